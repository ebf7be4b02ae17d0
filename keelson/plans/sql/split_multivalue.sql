WITH ws AS (SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS w),
cells AS (SELECT id, 'org_names' AS column_name, org_names AS cell FROM target_projects UNION ALL SELECT id, 'roles' AS column_name, roles AS cell FROM target_projects UNION ALL SELECT id, 'org_countries' AS column_name, org_countries AS cell FROM target_projects UNION ALL SELECT id, 'org_country_names' AS column_name, org_country_names AS cell FROM target_projects UNION ALL SELECT id, 'organization_urls' AS column_name, organization_urls AS cell FROM target_projects UNION ALL SELECT id, 'contact_forms' AS column_name, contact_forms AS cell FROM target_projects UNION ALL SELECT id, 'cities' AS column_name, cities AS cell FROM target_projects UNION ALL SELECT id, 'topics_codes' AS column_name, topics_codes AS cell FROM target_projects UNION ALL SELECT id, 'topics_desc' AS column_name, topics_desc AS cell FROM target_projects UNION ALL SELECT id, 'euroscivoc_labels' AS column_name, euroscivoc_labels AS cell FROM target_projects UNION ALL SELECT id, 'euroscivoc_codes' AS column_name, euroscivoc_codes AS cell FROM target_projects UNION ALL SELECT id, 'project_urls' AS column_name, project_urls AS cell FROM target_projects),
items AS (SELECT id, column_name, trim(unnest(string_split(cell, '|')), ws.w) AS value, generate_subscripts(string_split(cell, '|'), 1) AS k FROM cells, ws WHERE cell IS NOT NULL)
SELECT id, column_name, CAST(row_number() OVER (PARTITION BY id, column_name ORDER BY k) AS INT) AS position, value FROM items WHERE value <> ''
