WITH ws AS (SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS w),
c AS (SELECT 'id' AS column_name, 'Core Project Info' AS category, CAST(count_if(id IS NOT NULL AND trim(id, ws.w) <> '') AS BIGINT) AS populated, CAST(count(*) AS BIGINT) AS total FROM target_projects, ws UNION ALL SELECT 'acronym' AS column_name, 'Core Project Info' AS category, CAST(count_if(acronym IS NOT NULL AND trim(acronym, ws.w) <> '') AS BIGINT) AS populated, CAST(count(*) AS BIGINT) AS total FROM target_projects, ws UNION ALL SELECT 'title' AS column_name, 'Core Project Info' AS category, CAST(count_if(title IS NOT NULL AND trim(title, ws.w) <> '') AS BIGINT) AS populated, CAST(count(*) AS BIGINT) AS total FROM target_projects, ws UNION ALL SELECT 'objective' AS column_name, 'Core Project Info' AS category, CAST(count_if(objective IS NOT NULL AND trim(objective, ws.w) <> '') AS BIGINT) AS populated, CAST(count(*) AS BIGINT) AS total FROM target_projects, ws UNION ALL SELECT 'status' AS column_name, 'Core Project Info' AS category, CAST(count_if(status IS NOT NULL AND trim(status, ws.w) <> '') AS BIGINT) AS populated, CAST(count(*) AS BIGINT) AS total FROM target_projects, ws UNION ALL SELECT 'startdate' AS column_name, 'Dates' AS category, CAST(count(startdate) AS BIGINT) AS populated, CAST(count(*) AS BIGINT) AS total FROM target_projects, ws UNION ALL SELECT 'enddate' AS column_name, 'Dates' AS category, CAST(count(enddate) AS BIGINT) AS populated, CAST(count(*) AS BIGINT) AS total FROM target_projects, ws UNION ALL SELECT 'contentupdatedate' AS column_name, 'Dates' AS category, CAST(count(contentupdatedate) AS BIGINT) AS populated, CAST(count(*) AS BIGINT) AS total FROM target_projects, ws UNION ALL SELECT 'frameworkprogramme' AS column_name, 'Programme Info' AS category, CAST(count_if(frameworkprogramme IS NOT NULL AND trim(frameworkprogramme, ws.w) <> '') AS BIGINT) AS populated, CAST(count(*) AS BIGINT) AS total FROM target_projects, ws UNION ALL SELECT 'legalbasis' AS column_name, 'Programme Info' AS category, CAST(count_if(legalbasis IS NOT NULL AND trim(legalbasis, ws.w) <> '') AS BIGINT) AS populated, CAST(count(*) AS BIGINT) AS total FROM target_projects, ws UNION ALL SELECT 'mastercall' AS column_name, 'Programme Info' AS category, CAST(count_if(mastercall IS NOT NULL AND trim(mastercall, ws.w) <> '') AS BIGINT) AS populated, CAST(count(*) AS BIGINT) AS total FROM target_projects, ws UNION ALL SELECT 'subcall' AS column_name, 'Programme Info' AS category, CAST(count_if(subcall IS NOT NULL AND trim(subcall, ws.w) <> '') AS BIGINT) AS populated, CAST(count(*) AS BIGINT) AS total FROM target_projects, ws UNION ALL SELECT 'fundingscheme' AS column_name, 'Programme Info' AS category, CAST(count_if(fundingscheme IS NOT NULL AND trim(fundingscheme, ws.w) <> '') AS BIGINT) AS populated, CAST(count(*) AS BIGINT) AS total FROM target_projects, ws UNION ALL SELECT 'ecmaxcontribution' AS column_name, 'Financial' AS category, CAST(count_if(ecmaxcontribution IS NOT NULL AND NOT isnan(ecmaxcontribution)) AS BIGINT) AS populated, CAST(count(*) AS BIGINT) AS total FROM target_projects, ws UNION ALL SELECT 'totalcost' AS column_name, 'Financial' AS category, CAST(count_if(totalcost IS NOT NULL AND NOT isnan(totalcost)) AS BIGINT) AS populated, CAST(count(*) AS BIGINT) AS total FROM target_projects, ws UNION ALL SELECT 'org_names' AS column_name, 'Organizations' AS category, CAST(count_if(org_names IS NOT NULL AND trim(org_names, ws.w) <> '') AS BIGINT) AS populated, CAST(count(*) AS BIGINT) AS total FROM target_projects, ws UNION ALL SELECT 'roles' AS column_name, 'Organizations' AS category, CAST(count_if(roles IS NOT NULL AND trim(roles, ws.w) <> '') AS BIGINT) AS populated, CAST(count(*) AS BIGINT) AS total FROM target_projects, ws UNION ALL SELECT 'org_countries' AS column_name, 'Organizations' AS category, CAST(count_if(org_countries IS NOT NULL AND trim(org_countries, ws.w) <> '') AS BIGINT) AS populated, CAST(count(*) AS BIGINT) AS total FROM target_projects, ws UNION ALL SELECT 'cities' AS column_name, 'Organizations' AS category, CAST(count_if(cities IS NOT NULL AND trim(cities, ws.w) <> '') AS BIGINT) AS populated, CAST(count(*) AS BIGINT) AS total FROM target_projects, ws UNION ALL SELECT 'organization_urls' AS column_name, 'Contact & URLs' AS category, CAST(count_if(organization_urls IS NOT NULL AND trim(organization_urls, ws.w) <> '') AS BIGINT) AS populated, CAST(count(*) AS BIGINT) AS total FROM target_projects, ws UNION ALL SELECT 'contact_forms' AS column_name, 'Contact & URLs' AS category, CAST(count_if(contact_forms IS NOT NULL AND trim(contact_forms, ws.w) <> '') AS BIGINT) AS populated, CAST(count(*) AS BIGINT) AS total FROM target_projects, ws UNION ALL SELECT 'project_urls' AS column_name, 'Contact & URLs' AS category, CAST(count_if(project_urls IS NOT NULL AND trim(project_urls, ws.w) <> '') AS BIGINT) AS populated, CAST(count(*) AS BIGINT) AS total FROM target_projects, ws UNION ALL SELECT 'topics_codes' AS column_name, 'Topics & Classification' AS category, CAST(count_if(topics_codes IS NOT NULL AND trim(topics_codes, ws.w) <> '') AS BIGINT) AS populated, CAST(count(*) AS BIGINT) AS total FROM target_projects, ws UNION ALL SELECT 'topics_desc' AS column_name, 'Topics & Classification' AS category, CAST(count_if(topics_desc IS NOT NULL AND trim(topics_desc, ws.w) <> '') AS BIGINT) AS populated, CAST(count(*) AS BIGINT) AS total FROM target_projects, ws UNION ALL SELECT 'euroscivoc_labels' AS column_name, 'Topics & Classification' AS category, CAST(count_if(euroscivoc_labels IS NOT NULL AND trim(euroscivoc_labels, ws.w) <> '') AS BIGINT) AS populated, CAST(count(*) AS BIGINT) AS total FROM target_projects, ws UNION ALL SELECT 'euroscivoc_codes' AS column_name, 'Topics & Classification' AS category, CAST(count_if(euroscivoc_codes IS NOT NULL AND trim(euroscivoc_codes, ws.w) <> '') AS BIGINT) AS populated, CAST(count(*) AS BIGINT) AS total FROM target_projects, ws UNION ALL SELECT 'rcn' AS column_name, 'Technical' AS category, CAST(count_if(rcn IS NOT NULL AND trim(rcn, ws.w) <> '') AS BIGINT) AS populated, CAST(count(*) AS BIGINT) AS total FROM target_projects, ws UNION ALL SELECT 'grantdoi' AS column_name, 'Technical' AS category, CAST(count_if(grantdoi IS NOT NULL AND trim(grantdoi, ws.w) <> '') AS BIGINT) AS populated, CAST(count(*) AS BIGINT) AS total FROM target_projects, ws UNION ALL SELECT 'programmesource' AS column_name, 'Technical' AS category, CAST(count_if(programmesource IS NOT NULL AND trim(programmesource, ws.w) <> '') AS BIGINT) AS populated, CAST(count(*) AS BIGINT) AS total FROM target_projects, ws),
p AS (SELECT *, CASE WHEN total = 0 THEN 0.0 ELSE 100.0 * populated / total END AS percent FROM c),
s AS (SELECT category, avg(percent) AS score FROM p GROUP BY category),
g AS (SELECT coalesce(avg(score), 0.0) AS score FROM s)
SELECT score, CASE WHEN score >= 80 THEN 'EXCELLENT' WHEN score >= 70 THEN 'GOOD' WHEN score >= 60 THEN 'FAIR' ELSE 'POOR' END AS rating, score >= 70 AS passed FROM g
