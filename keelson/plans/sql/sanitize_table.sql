WITH ws AS (SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS w) SELECT (CASE WHEN length(replace(replace(nullif(replace(nullif(trim(id, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' ')) > 10000 THEN substring(replace(replace(nullif(replace(nullif(trim(id, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' '), 1, 9997) || '...' ELSE replace(replace(nullif(replace(nullif(trim(id, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' ') END) AS id, (CASE WHEN length(replace(replace(nullif(replace(nullif(trim(rcn, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' ')) > 10000 THEN substring(replace(replace(nullif(replace(nullif(trim(rcn, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' '), 1, 9997) || '...' ELSE replace(replace(nullif(replace(nullif(trim(rcn, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' ') END) AS rcn, (CASE WHEN length(replace(replace(nullif(replace(nullif(trim(grantdoi, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' ')) > 10000 THEN substring(replace(replace(nullif(replace(nullif(trim(grantdoi, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' '), 1, 9997) || '...' ELSE replace(replace(nullif(replace(nullif(trim(grantdoi, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' ') END) AS grantdoi, (CASE WHEN length(replace(replace(nullif(replace(nullif(trim(acronym, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' ')) > 10000 THEN substring(replace(replace(nullif(replace(nullif(trim(acronym, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' '), 1, 9997) || '...' ELSE replace(replace(nullif(replace(nullif(trim(acronym, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' ') END) AS acronym, (CASE WHEN length(replace(replace(nullif(replace(nullif(trim(status, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' ')) > 10000 THEN substring(replace(replace(nullif(replace(nullif(trim(status, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' '), 1, 9997) || '...' ELSE replace(replace(nullif(replace(nullif(trim(status, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' ') END) AS status, (CASE WHEN length(replace(replace(nullif(replace(nullif(trim(title, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' ')) > 10000 THEN substring(replace(replace(nullif(replace(nullif(trim(title, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' '), 1, 9997) || '...' ELSE replace(replace(nullif(replace(nullif(trim(title, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' ') END) AS title, (CASE WHEN length(replace(replace(nullif(replace(nullif(trim(objective, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' ')) > 10000 THEN substring(replace(replace(nullif(replace(nullif(trim(objective, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' '), 1, 9997) || '...' ELSE replace(replace(nullif(replace(nullif(trim(objective, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' ') END) AS objective, strftime(startdate, '%Y-%m-%d') AS startdate, strftime(enddate, '%Y-%m-%d') AS enddate, strftime(contentupdatedate, '%Y-%m-%d') AS contentupdatedate, (CASE WHEN length(replace(replace(nullif(replace(nullif(trim(frameworkprogramme, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' ')) > 10000 THEN substring(replace(replace(nullif(replace(nullif(trim(frameworkprogramme, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' '), 1, 9997) || '...' ELSE replace(replace(nullif(replace(nullif(trim(frameworkprogramme, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' ') END) AS frameworkprogramme, (CASE WHEN length(replace(replace(nullif(replace(nullif(trim(legalbasis, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' ')) > 10000 THEN substring(replace(replace(nullif(replace(nullif(trim(legalbasis, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' '), 1, 9997) || '...' ELSE replace(replace(nullif(replace(nullif(trim(legalbasis, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' ') END) AS legalbasis, (CASE WHEN length(replace(replace(nullif(replace(nullif(trim(mastercall, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' ')) > 10000 THEN substring(replace(replace(nullif(replace(nullif(trim(mastercall, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' '), 1, 9997) || '...' ELSE replace(replace(nullif(replace(nullif(trim(mastercall, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' ') END) AS mastercall, (CASE WHEN length(replace(replace(nullif(replace(nullif(trim(subcall, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' ')) > 10000 THEN substring(replace(replace(nullif(replace(nullif(trim(subcall, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' '), 1, 9997) || '...' ELSE replace(replace(nullif(replace(nullif(trim(subcall, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' ') END) AS subcall, (CASE WHEN length(replace(replace(nullif(replace(nullif(trim(fundingscheme, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' ')) > 10000 THEN substring(replace(replace(nullif(replace(nullif(trim(fundingscheme, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' '), 1, 9997) || '...' ELSE replace(replace(nullif(replace(nullif(trim(fundingscheme, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' ') END) AS fundingscheme, CASE WHEN isfinite(ecmaxcontribution) THEN ecmaxcontribution END AS ecmaxcontribution, CASE WHEN isfinite(totalcost) THEN totalcost END AS totalcost, (CASE WHEN length(replace(replace(nullif(replace(nullif(trim(org_names, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' ')) > 10000 THEN substring(replace(replace(nullif(replace(nullif(trim(org_names, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' '), 1, 9997) || '...' ELSE replace(replace(nullif(replace(nullif(trim(org_names, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' ') END) AS org_names, (CASE WHEN length(replace(replace(nullif(replace(nullif(trim(roles, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' ')) > 10000 THEN substring(replace(replace(nullif(replace(nullif(trim(roles, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' '), 1, 9997) || '...' ELSE replace(replace(nullif(replace(nullif(trim(roles, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' ') END) AS roles, (CASE WHEN length(replace(replace(nullif(replace(nullif(trim(org_countries, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' ')) > 10000 THEN substring(replace(replace(nullif(replace(nullif(trim(org_countries, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' '), 1, 9997) || '...' ELSE replace(replace(nullif(replace(nullif(trim(org_countries, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' ') END) AS org_countries, (CASE WHEN length(replace(replace(nullif(replace(nullif(trim(org_country_names, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' ')) > 10000 THEN substring(replace(replace(nullif(replace(nullif(trim(org_country_names, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' '), 1, 9997) || '...' ELSE replace(replace(nullif(replace(nullif(trim(org_country_names, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' ') END) AS org_country_names, (CASE WHEN length(replace(replace(nullif(replace(nullif(trim(organization_urls, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' ')) > 10000 THEN substring(replace(replace(nullif(replace(nullif(trim(organization_urls, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' '), 1, 9997) || '...' ELSE replace(replace(nullif(replace(nullif(trim(organization_urls, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' ') END) AS organization_urls, (CASE WHEN length(replace(replace(nullif(replace(nullif(trim(contact_forms, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' ')) > 10000 THEN substring(replace(replace(nullif(replace(nullif(trim(contact_forms, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' '), 1, 9997) || '...' ELSE replace(replace(nullif(replace(nullif(trim(contact_forms, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' ') END) AS contact_forms, (CASE WHEN length(replace(replace(nullif(replace(nullif(trim(cities, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' ')) > 10000 THEN substring(replace(replace(nullif(replace(nullif(trim(cities, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' '), 1, 9997) || '...' ELSE replace(replace(nullif(replace(nullif(trim(cities, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' ') END) AS cities, (CASE WHEN length(replace(replace(nullif(replace(nullif(trim(topics_codes, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' ')) > 10000 THEN substring(replace(replace(nullif(replace(nullif(trim(topics_codes, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' '), 1, 9997) || '...' ELSE replace(replace(nullif(replace(nullif(trim(topics_codes, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' ') END) AS topics_codes, (CASE WHEN length(replace(replace(nullif(replace(nullif(trim(topics_desc, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' ')) > 10000 THEN substring(replace(replace(nullif(replace(nullif(trim(topics_desc, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' '), 1, 9997) || '...' ELSE replace(replace(nullif(replace(nullif(trim(topics_desc, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' ') END) AS topics_desc, (CASE WHEN length(replace(replace(nullif(replace(nullif(trim(euroscivoc_labels, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' ')) > 10000 THEN substring(replace(replace(nullif(replace(nullif(trim(euroscivoc_labels, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' '), 1, 9997) || '...' ELSE replace(replace(nullif(replace(nullif(trim(euroscivoc_labels, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' ') END) AS euroscivoc_labels, (CASE WHEN length(replace(replace(nullif(replace(nullif(trim(euroscivoc_codes, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' ')) > 10000 THEN substring(replace(replace(nullif(replace(nullif(trim(euroscivoc_codes, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' '), 1, 9997) || '...' ELSE replace(replace(nullif(replace(nullif(trim(euroscivoc_codes, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' ') END) AS euroscivoc_codes, (CASE WHEN length(replace(replace(nullif(replace(nullif(trim(project_urls, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' ')) > 10000 THEN substring(replace(replace(nullif(replace(nullif(trim(project_urls, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' '), 1, 9997) || '...' ELSE replace(replace(nullif(replace(nullif(trim(project_urls, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' ') END) AS project_urls, (CASE WHEN length(replace(replace(nullif(replace(nullif(trim(programmesource, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' ')) > 10000 THEN substring(replace(replace(nullif(replace(nullif(trim(programmesource, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' '), 1, 9997) || '...' ELSE replace(replace(nullif(replace(nullif(trim(programmesource, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' ') END) AS programmesource, strftime(timezone('UTC', created_at), '%Y-%m-%d') AS created_at, strftime(timezone('UTC', updated_at), '%Y-%m-%d') AS updated_at FROM target_projects, ws
