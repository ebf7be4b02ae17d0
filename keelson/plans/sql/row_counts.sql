SELECT 'id' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(id) AS BIGINT) AS non_null FROM target_projects UNION ALL SELECT 'rcn' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(rcn) AS BIGINT) AS non_null FROM target_projects UNION ALL SELECT 'grantdoi' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(grantdoi) AS BIGINT) AS non_null FROM target_projects UNION ALL SELECT 'acronym' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(acronym) AS BIGINT) AS non_null FROM target_projects UNION ALL SELECT 'status' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(status) AS BIGINT) AS non_null FROM target_projects UNION ALL SELECT 'title' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(title) AS BIGINT) AS non_null FROM target_projects UNION ALL SELECT 'objective' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(objective) AS BIGINT) AS non_null FROM target_projects UNION ALL SELECT 'startdate' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(startdate) AS BIGINT) AS non_null FROM target_projects UNION ALL SELECT 'enddate' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(enddate) AS BIGINT) AS non_null FROM target_projects UNION ALL SELECT 'contentupdatedate' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(contentupdatedate) AS BIGINT) AS non_null FROM target_projects UNION ALL SELECT 'frameworkprogramme' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(frameworkprogramme) AS BIGINT) AS non_null FROM target_projects UNION ALL SELECT 'legalbasis' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(legalbasis) AS BIGINT) AS non_null FROM target_projects UNION ALL SELECT 'mastercall' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(mastercall) AS BIGINT) AS non_null FROM target_projects UNION ALL SELECT 'subcall' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(subcall) AS BIGINT) AS non_null FROM target_projects UNION ALL SELECT 'fundingscheme' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(fundingscheme) AS BIGINT) AS non_null FROM target_projects UNION ALL SELECT 'ecmaxcontribution' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(ecmaxcontribution) AS BIGINT) AS non_null FROM target_projects UNION ALL SELECT 'totalcost' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(totalcost) AS BIGINT) AS non_null FROM target_projects UNION ALL SELECT 'org_names' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(org_names) AS BIGINT) AS non_null FROM target_projects UNION ALL SELECT 'roles' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(roles) AS BIGINT) AS non_null FROM target_projects UNION ALL SELECT 'org_countries' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(org_countries) AS BIGINT) AS non_null FROM target_projects UNION ALL SELECT 'org_country_names' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(org_country_names) AS BIGINT) AS non_null FROM target_projects UNION ALL SELECT 'organization_urls' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(organization_urls) AS BIGINT) AS non_null FROM target_projects UNION ALL SELECT 'contact_forms' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(contact_forms) AS BIGINT) AS non_null FROM target_projects UNION ALL SELECT 'cities' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(cities) AS BIGINT) AS non_null FROM target_projects UNION ALL SELECT 'topics_codes' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(topics_codes) AS BIGINT) AS non_null FROM target_projects UNION ALL SELECT 'topics_desc' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(topics_desc) AS BIGINT) AS non_null FROM target_projects UNION ALL SELECT 'euroscivoc_labels' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(euroscivoc_labels) AS BIGINT) AS non_null FROM target_projects UNION ALL SELECT 'euroscivoc_codes' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(euroscivoc_codes) AS BIGINT) AS non_null FROM target_projects UNION ALL SELECT 'project_urls' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(project_urls) AS BIGINT) AS non_null FROM target_projects UNION ALL SELECT 'programmesource' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(programmesource) AS BIGINT) AS non_null FROM target_projects UNION ALL SELECT 'created_at' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(created_at) AS BIGINT) AS non_null FROM target_projects UNION ALL SELECT 'updated_at' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(updated_at) AS BIGINT) AS non_null FROM target_projects
