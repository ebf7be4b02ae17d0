WITH ws AS (SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS w)
SELECT programmesource, CAST(count(*) AS BIGINT) AS projects,
  CAST(count_if(org_countries IS NOT NULL AND trim(org_countries, ws.w) <> '') AS BIGINT) AS with_codes,
  CAST(count_if(org_country_names IS NOT NULL AND trim(org_country_names, ws.w) <> '') AS BIGINT) AS with_names,
  100.0 * count_if(org_country_names IS NOT NULL AND trim(org_country_names, ws.w) <> '') / count(*) AS pct
FROM target_projects, ws GROUP BY programmesource
