SELECT id, 'id' AS column_name, 'nul_byte' AS issue, CAST(length(id) AS BIGINT) AS length FROM target_projects WHERE contains(id, chr(0)) UNION ALL SELECT id, 'id', 'too_long', CAST(length(id) AS BIGINT) FROM target_projects WHERE length(id) > 1000000 UNION ALL SELECT id, 'rcn' AS column_name, 'nul_byte' AS issue, CAST(length(rcn) AS BIGINT) AS length FROM target_projects WHERE contains(rcn, chr(0)) UNION ALL SELECT id, 'rcn', 'too_long', CAST(length(rcn) AS BIGINT) FROM target_projects WHERE length(rcn) > 1000000 UNION ALL SELECT id, 'grantdoi' AS column_name, 'nul_byte' AS issue, CAST(length(grantdoi) AS BIGINT) AS length FROM target_projects WHERE contains(grantdoi, chr(0)) UNION ALL SELECT id, 'grantdoi', 'too_long', CAST(length(grantdoi) AS BIGINT) FROM target_projects WHERE length(grantdoi) > 1000000 UNION ALL SELECT id, 'acronym' AS column_name, 'nul_byte' AS issue, CAST(length(acronym) AS BIGINT) AS length FROM target_projects WHERE contains(acronym, chr(0)) UNION ALL SELECT id, 'acronym', 'too_long', CAST(length(acronym) AS BIGINT) FROM target_projects WHERE length(acronym) > 1000000 UNION ALL SELECT id, 'status' AS column_name, 'nul_byte' AS issue, CAST(length(status) AS BIGINT) AS length FROM target_projects WHERE contains(status, chr(0)) UNION ALL SELECT id, 'status', 'too_long', CAST(length(status) AS BIGINT) FROM target_projects WHERE length(status) > 1000000 UNION ALL SELECT id, 'title' AS column_name, 'nul_byte' AS issue, CAST(length(title) AS BIGINT) AS length FROM target_projects WHERE contains(title, chr(0)) UNION ALL SELECT id, 'title', 'too_long', CAST(length(title) AS BIGINT) FROM target_projects WHERE length(title) > 1000000 UNION ALL SELECT id, 'objective' AS column_name, 'nul_byte' AS issue, CAST(length(objective) AS BIGINT) AS length FROM target_projects WHERE contains(objective, chr(0)) UNION ALL SELECT id, 'objective', 'too_long', CAST(length(objective) AS BIGINT) FROM target_projects WHERE length(objective) > 1000000 UNION ALL SELECT id, 'frameworkprogramme' AS column_name, 'nul_byte' AS issue, CAST(length(frameworkprogramme) AS BIGINT) AS length FROM target_projects WHERE contains(frameworkprogramme, chr(0)) UNION ALL SELECT id, 'frameworkprogramme', 'too_long', CAST(length(frameworkprogramme) AS BIGINT) FROM target_projects WHERE length(frameworkprogramme) > 1000000 UNION ALL SELECT id, 'legalbasis' AS column_name, 'nul_byte' AS issue, CAST(length(legalbasis) AS BIGINT) AS length FROM target_projects WHERE contains(legalbasis, chr(0)) UNION ALL SELECT id, 'legalbasis', 'too_long', CAST(length(legalbasis) AS BIGINT) FROM target_projects WHERE length(legalbasis) > 1000000 UNION ALL SELECT id, 'mastercall' AS column_name, 'nul_byte' AS issue, CAST(length(mastercall) AS BIGINT) AS length FROM target_projects WHERE contains(mastercall, chr(0)) UNION ALL SELECT id, 'mastercall', 'too_long', CAST(length(mastercall) AS BIGINT) FROM target_projects WHERE length(mastercall) > 1000000 UNION ALL SELECT id, 'subcall' AS column_name, 'nul_byte' AS issue, CAST(length(subcall) AS BIGINT) AS length FROM target_projects WHERE contains(subcall, chr(0)) UNION ALL SELECT id, 'subcall', 'too_long', CAST(length(subcall) AS BIGINT) FROM target_projects WHERE length(subcall) > 1000000 UNION ALL SELECT id, 'fundingscheme' AS column_name, 'nul_byte' AS issue, CAST(length(fundingscheme) AS BIGINT) AS length FROM target_projects WHERE contains(fundingscheme, chr(0)) UNION ALL SELECT id, 'fundingscheme', 'too_long', CAST(length(fundingscheme) AS BIGINT) FROM target_projects WHERE length(fundingscheme) > 1000000 UNION ALL SELECT id, 'ecmaxcontribution' AS column_name, 'non_finite' AS issue, CAST(NULL AS BIGINT) AS length FROM target_projects WHERE NOT isfinite(ecmaxcontribution) UNION ALL SELECT id, 'totalcost' AS column_name, 'non_finite' AS issue, CAST(NULL AS BIGINT) AS length FROM target_projects WHERE NOT isfinite(totalcost) UNION ALL SELECT id, 'org_names' AS column_name, 'nul_byte' AS issue, CAST(length(org_names) AS BIGINT) AS length FROM target_projects WHERE contains(org_names, chr(0)) UNION ALL SELECT id, 'org_names', 'too_long', CAST(length(org_names) AS BIGINT) FROM target_projects WHERE length(org_names) > 1000000 UNION ALL SELECT id, 'roles' AS column_name, 'nul_byte' AS issue, CAST(length(roles) AS BIGINT) AS length FROM target_projects WHERE contains(roles, chr(0)) UNION ALL SELECT id, 'roles', 'too_long', CAST(length(roles) AS BIGINT) FROM target_projects WHERE length(roles) > 1000000 UNION ALL SELECT id, 'org_countries' AS column_name, 'nul_byte' AS issue, CAST(length(org_countries) AS BIGINT) AS length FROM target_projects WHERE contains(org_countries, chr(0)) UNION ALL SELECT id, 'org_countries', 'too_long', CAST(length(org_countries) AS BIGINT) FROM target_projects WHERE length(org_countries) > 1000000 UNION ALL SELECT id, 'org_country_names' AS column_name, 'nul_byte' AS issue, CAST(length(org_country_names) AS BIGINT) AS length FROM target_projects WHERE contains(org_country_names, chr(0)) UNION ALL SELECT id, 'org_country_names', 'too_long', CAST(length(org_country_names) AS BIGINT) FROM target_projects WHERE length(org_country_names) > 1000000 UNION ALL SELECT id, 'organization_urls' AS column_name, 'nul_byte' AS issue, CAST(length(organization_urls) AS BIGINT) AS length FROM target_projects WHERE contains(organization_urls, chr(0)) UNION ALL SELECT id, 'organization_urls', 'too_long', CAST(length(organization_urls) AS BIGINT) FROM target_projects WHERE length(organization_urls) > 1000000 UNION ALL SELECT id, 'contact_forms' AS column_name, 'nul_byte' AS issue, CAST(length(contact_forms) AS BIGINT) AS length FROM target_projects WHERE contains(contact_forms, chr(0)) UNION ALL SELECT id, 'contact_forms', 'too_long', CAST(length(contact_forms) AS BIGINT) FROM target_projects WHERE length(contact_forms) > 1000000 UNION ALL SELECT id, 'cities' AS column_name, 'nul_byte' AS issue, CAST(length(cities) AS BIGINT) AS length FROM target_projects WHERE contains(cities, chr(0)) UNION ALL SELECT id, 'cities', 'too_long', CAST(length(cities) AS BIGINT) FROM target_projects WHERE length(cities) > 1000000 UNION ALL SELECT id, 'topics_codes' AS column_name, 'nul_byte' AS issue, CAST(length(topics_codes) AS BIGINT) AS length FROM target_projects WHERE contains(topics_codes, chr(0)) UNION ALL SELECT id, 'topics_codes', 'too_long', CAST(length(topics_codes) AS BIGINT) FROM target_projects WHERE length(topics_codes) > 1000000 UNION ALL SELECT id, 'topics_desc' AS column_name, 'nul_byte' AS issue, CAST(length(topics_desc) AS BIGINT) AS length FROM target_projects WHERE contains(topics_desc, chr(0)) UNION ALL SELECT id, 'topics_desc', 'too_long', CAST(length(topics_desc) AS BIGINT) FROM target_projects WHERE length(topics_desc) > 1000000 UNION ALL SELECT id, 'euroscivoc_labels' AS column_name, 'nul_byte' AS issue, CAST(length(euroscivoc_labels) AS BIGINT) AS length FROM target_projects WHERE contains(euroscivoc_labels, chr(0)) UNION ALL SELECT id, 'euroscivoc_labels', 'too_long', CAST(length(euroscivoc_labels) AS BIGINT) FROM target_projects WHERE length(euroscivoc_labels) > 1000000 UNION ALL SELECT id, 'euroscivoc_codes' AS column_name, 'nul_byte' AS issue, CAST(length(euroscivoc_codes) AS BIGINT) AS length FROM target_projects WHERE contains(euroscivoc_codes, chr(0)) UNION ALL SELECT id, 'euroscivoc_codes', 'too_long', CAST(length(euroscivoc_codes) AS BIGINT) FROM target_projects WHERE length(euroscivoc_codes) > 1000000 UNION ALL SELECT id, 'project_urls' AS column_name, 'nul_byte' AS issue, CAST(length(project_urls) AS BIGINT) AS length FROM target_projects WHERE contains(project_urls, chr(0)) UNION ALL SELECT id, 'project_urls', 'too_long', CAST(length(project_urls) AS BIGINT) FROM target_projects WHERE length(project_urls) > 1000000 UNION ALL SELECT id, 'programmesource' AS column_name, 'nul_byte' AS issue, CAST(length(programmesource) AS BIGINT) AS length FROM target_projects WHERE contains(programmesource, chr(0)) UNION ALL SELECT id, 'programmesource', 'too_long', CAST(length(programmesource) AS BIGINT) FROM target_projects WHERE length(programmesource) > 1000000
