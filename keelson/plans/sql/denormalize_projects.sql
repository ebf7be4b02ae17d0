WITH ws AS (SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS w),
ro_b AS (SELECT t.*, (CASE WHEN t.projectID IS NULL THEN NULL WHEN regexp_full_match(trim(t.projectID, ws.w), '(?i)[+-]?(nan|inf|infinity)') THEN NULL WHEN regexp_full_match(trim(t.projectID, ws.w), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN coalesce(CAST(TRY_CAST(CASE WHEN regexp_extract(trim(t.projectID, ws.w), '^([+-]?)', 1) = '-' THEN '-' ELSE '' END || CASE WHEN regexp_extract(trim(t.projectID, ws.w), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(trim(t.projectID, ws.w), '^[+-]?([0-9]*)', 1) END AS BIGINT) AS VARCHAR), t.projectID) WHEN regexp_full_match(trim(t.projectID, ws.w), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN coalesce(CAST(TRY_CAST(trunc(TRY_CAST(trim(t.projectID, ws.w) AS DOUBLE)) AS BIGINT) AS VARCHAR), t.projectID) ELSE t.projectID END) AS id FROM (SELECT o.*, (CASE WHEN o.country IS NULL OR upper(trim(o.country, ws.w)) = '' THEN '' ELSE coalesce(cn.name, upper(trim(o.country, ws.w))) END) AS cname FROM org_records o CROSS JOIN (SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS w) ws LEFT JOIN country_names cn ON cn.code = upper(trim(o.country, ws.w))) t, ws WHERE t.member LIKE '%.json'),
ro_l AS (SELECT source, id, 0 AS f, trim(v0, ws.w) AS v, rec_no FROM (SELECT source, id, name AS v0, rec_no FROM ro_b) b2, ws UNION ALL SELECT source, id, 1 AS f, trim(v0, ws.w) AS v, rec_no FROM (SELECT source, id, role AS v0, rec_no FROM ro_b) b2, ws UNION ALL SELECT source, id, 2 AS f, trim(v0, ws.w) AS v, rec_no FROM (SELECT source, id, country AS v0, rec_no FROM ro_b) b2, ws UNION ALL SELECT source, id, 3 AS f, trim(v0, ws.w) AS v, rec_no FROM (SELECT source, id, cname AS v0, rec_no FROM ro_b) b2, ws UNION ALL SELECT source, id, 4 AS f, trim(v0, ws.w) AS v, rec_no FROM (SELECT source, id, organizationURL AS v0, rec_no FROM ro_b) b2, ws UNION ALL SELECT source, id, 5 AS f, trim(v0, ws.w) AS v, rec_no FROM (SELECT source, id, contactForm AS v0, rec_no FROM ro_b) b2, ws UNION ALL SELECT source, id, 6 AS f, trim(v0, ws.w) AS v, rec_no FROM (SELECT source, id, city AS v0, rec_no FROM ro_b) b2, ws),
ro_f AS (SELECT source, id, f, v, min(rec_no) AS o FROM ro_l WHERE v IS NOT NULL AND v <> '' GROUP BY ALL),
ro_s AS (SELECT source, id, f, string_agg(v, ' | ' ORDER BY o) AS lst FROM ro_f GROUP BY ALL),
ro AS (SELECT g.source, g.id, coalesce(max(CASE WHEN f = 0 THEN lst END), '') AS org_names, coalesce(max(CASE WHEN f = 1 THEN lst END), '') AS roles, coalesce(max(CASE WHEN f = 2 THEN lst END), '') AS org_countries, coalesce(max(CASE WHEN f = 3 THEN lst END), '') AS org_country_names, coalesce(max(CASE WHEN f = 4 THEN lst END), '') AS organization_urls, coalesce(max(CASE WHEN f = 5 THEN lst END), '') AS contact_forms, coalesce(max(CASE WHEN f = 6 THEN lst END), '') AS cities FROM (SELECT DISTINCT source, id FROM ro_b WHERE id IS NOT NULL) g LEFT JOIN ro_s l ON l.source = g.source AND l.id = g.id GROUP BY g.source, g.id),
rt_b AS (SELECT t.*, (CASE WHEN t.projectID IS NULL THEN NULL WHEN regexp_full_match(trim(t.projectID, ws.w), '(?i)[+-]?(nan|inf|infinity)') THEN NULL WHEN regexp_full_match(trim(t.projectID, ws.w), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN coalesce(CAST(TRY_CAST(CASE WHEN regexp_extract(trim(t.projectID, ws.w), '^([+-]?)', 1) = '-' THEN '-' ELSE '' END || CASE WHEN regexp_extract(trim(t.projectID, ws.w), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(trim(t.projectID, ws.w), '^[+-]?([0-9]*)', 1) END AS BIGINT) AS VARCHAR), t.projectID) WHEN regexp_full_match(trim(t.projectID, ws.w), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN coalesce(CAST(TRY_CAST(trunc(TRY_CAST(trim(t.projectID, ws.w) AS DOUBLE)) AS BIGINT) AS VARCHAR), t.projectID) ELSE t.projectID END) AS id FROM topic_records t, ws WHERE t.member LIKE '%.json'),
rt_l AS (SELECT source, id, 0 AS f, trim(v0, ws.w) AS v, rec_no FROM (SELECT source, id, topic AS v0, rec_no FROM rt_b) b2, ws UNION ALL SELECT source, id, 1 AS f, trim(v0, ws.w) AS v, rec_no FROM (SELECT source, id, title AS v0, rec_no FROM rt_b) b2, ws),
rt_f AS (SELECT source, id, f, v, min(rec_no) AS o FROM rt_l WHERE v IS NOT NULL AND v <> '' GROUP BY ALL),
rt_s AS (SELECT source, id, f, string_agg(v, ' | ' ORDER BY o) AS lst FROM rt_f GROUP BY ALL),
rt AS (SELECT g.source, g.id, coalesce(max(CASE WHEN f = 0 THEN lst END), '') AS topics_codes, coalesce(max(CASE WHEN f = 1 THEN lst END), '') AS topics_desc FROM (SELECT DISTINCT source, id FROM rt_b WHERE id IS NOT NULL) g LEFT JOIN rt_s l ON l.source = g.source AND l.id = g.id GROUP BY g.source, g.id),
rv_b AS (SELECT t.*, (CASE WHEN t.projectID IS NULL THEN NULL WHEN regexp_full_match(trim(t.projectID, ws.w), '(?i)[+-]?(nan|inf|infinity)') THEN NULL WHEN regexp_full_match(trim(t.projectID, ws.w), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN coalesce(CAST(TRY_CAST(CASE WHEN regexp_extract(trim(t.projectID, ws.w), '^([+-]?)', 1) = '-' THEN '-' ELSE '' END || CASE WHEN regexp_extract(trim(t.projectID, ws.w), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(trim(t.projectID, ws.w), '^[+-]?([0-9]*)', 1) END AS BIGINT) AS VARCHAR), t.projectID) WHEN regexp_full_match(trim(t.projectID, ws.w), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN coalesce(CAST(TRY_CAST(trunc(TRY_CAST(trim(t.projectID, ws.w) AS DOUBLE)) AS BIGINT) AS VARCHAR), t.projectID) ELSE t.projectID END) AS id FROM vocab_records t, ws WHERE t.member LIKE '%.json'),
rv_l AS (SELECT source, id, 0 AS f, trim(v0, ws.w) AS v, rec_no FROM (SELECT source, id, coalesce(euroSciVocCode, code, euroSciVoc) AS v0, rec_no FROM rv_b) b2, ws UNION ALL SELECT source, id, 1 AS f, trim(v0, ws.w) AS v, rec_no FROM (SELECT source, id, coalesce(euroSciVocTitle, title, label, euroSciVocLabel) AS v0, rec_no FROM rv_b) b2, ws),
rv_f AS (SELECT source, id, f, v, min(rec_no) AS o FROM rv_l WHERE v IS NOT NULL AND v <> '' GROUP BY ALL),
rv_s AS (SELECT source, id, f, string_agg(v, ' | ' ORDER BY o) AS lst FROM rv_f GROUP BY ALL),
rv AS (SELECT g.source, g.id, coalesce(max(CASE WHEN f = 0 THEN lst END), '') AS euroscivoc_codes, coalesce(max(CASE WHEN f = 1 THEN lst END), '') AS euroscivoc_labels FROM (SELECT DISTINCT source, id FROM rv_b WHERE id IS NOT NULL) g LEFT JOIN rv_s l ON l.source = g.source AND l.id = g.id GROUP BY g.source, g.id),
rl_b AS (SELECT t.*, (CASE WHEN t.projectID IS NULL THEN NULL WHEN regexp_full_match(trim(t.projectID, ws.w), '(?i)[+-]?(nan|inf|infinity)') THEN NULL WHEN regexp_full_match(trim(t.projectID, ws.w), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN coalesce(CAST(TRY_CAST(CASE WHEN regexp_extract(trim(t.projectID, ws.w), '^([+-]?)', 1) = '-' THEN '-' ELSE '' END || CASE WHEN regexp_extract(trim(t.projectID, ws.w), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(trim(t.projectID, ws.w), '^[+-]?([0-9]*)', 1) END AS BIGINT) AS VARCHAR), t.projectID) WHEN regexp_full_match(trim(t.projectID, ws.w), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN coalesce(CAST(TRY_CAST(trunc(TRY_CAST(trim(t.projectID, ws.w) AS DOUBLE)) AS BIGINT) AS VARCHAR), t.projectID) ELSE t.projectID END) AS id FROM link_records t, ws WHERE t.member LIKE '%.json'),
rl_l AS (SELECT source, id, 0 AS f, trim(v0, ws.w) AS v, rec_no FROM (SELECT source, id, coalesce(physUrl, url) AS v0, rec_no FROM rl_b) b2, ws),
rl_f AS (SELECT source, id, f, v, min(rec_no) AS o FROM rl_l WHERE v IS NOT NULL AND v <> '' GROUP BY ALL),
rl_s AS (SELECT source, id, f, string_agg(v, ' | ' ORDER BY o) AS lst FROM rl_f GROUP BY ALL),
rl AS (SELECT g.source, g.id, coalesce(max(CASE WHEN f = 0 THEN lst END), '') AS project_urls FROM (SELECT DISTINCT source, id FROM rl_b WHERE id IS NOT NULL) g LEFT JOIN rl_s l ON l.source = g.source AND l.id = g.id GROUP BY g.source, g.id),
lb_b AS (SELECT t.*, (CASE WHEN t.projectID IS NULL THEN NULL WHEN regexp_full_match(trim(t.projectID, ws.w), '(?i)[+-]?(nan|inf|infinity)') THEN NULL WHEN regexp_full_match(trim(t.projectID, ws.w), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN coalesce(CAST(TRY_CAST(CASE WHEN regexp_extract(trim(t.projectID, ws.w), '^([+-]?)', 1) = '-' THEN '-' ELSE '' END || CASE WHEN regexp_extract(trim(t.projectID, ws.w), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(trim(t.projectID, ws.w), '^[+-]?([0-9]*)', 1) END AS BIGINT) AS VARCHAR), t.projectID) WHEN regexp_full_match(trim(t.projectID, ws.w), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN coalesce(CAST(TRY_CAST(trunc(TRY_CAST(trim(t.projectID, ws.w) AS DOUBLE)) AS BIGINT) AS VARCHAR), t.projectID) ELSE t.projectID END) AS id FROM legal_records t, ws WHERE t.member LIKE '%.json'),
lb_r AS (SELECT source, id, legalBasis, row_number() OVER (PARTITION BY source, id ORDER BY rec_no) rn FROM lb_b WHERE id IS NOT NULL),
lb AS (SELECT source, id, coalesce(legalBasis, '') AS legalbasis FROM lb_r WHERE rn = 1),
recs AS (SELECT p.*, (CASE WHEN id IS NULL OR id = '' THEN (CASE WHEN projectID IS NULL THEN NULL WHEN regexp_full_match(trim(projectID, ws.w), '(?i)[+-]?(nan|inf|infinity)') THEN NULL WHEN regexp_full_match(trim(projectID, ws.w), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN coalesce(CAST(TRY_CAST(CASE WHEN regexp_extract(trim(projectID, ws.w), '^([+-]?)', 1) = '-' THEN '-' ELSE '' END || CASE WHEN regexp_extract(trim(projectID, ws.w), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(trim(projectID, ws.w), '^[+-]?([0-9]*)', 1) END AS BIGINT) AS VARCHAR), projectID) WHEN regexp_full_match(trim(projectID, ws.w), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN coalesce(CAST(TRY_CAST(trunc(TRY_CAST(trim(projectID, ws.w) AS DOUBLE)) AS BIGINT) AS VARCHAR), projectID) ELSE projectID END) ELSE (CASE WHEN id IS NULL THEN NULL WHEN regexp_full_match(trim(id, ws.w), '(?i)[+-]?(nan|inf|infinity)') THEN NULL WHEN regexp_full_match(trim(id, ws.w), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN coalesce(CAST(TRY_CAST(CASE WHEN regexp_extract(trim(id, ws.w), '^([+-]?)', 1) = '-' THEN '-' ELSE '' END || CASE WHEN regexp_extract(trim(id, ws.w), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(trim(id, ws.w), '^[+-]?([0-9]*)', 1) END AS BIGINT) AS VARCHAR), id) WHEN regexp_full_match(trim(id, ws.w), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN coalesce(CAST(TRY_CAST(trunc(TRY_CAST(trim(id, ws.w) AS DOUBLE)) AS BIGINT) AS VARCHAR), id) ELSE id END) END) AS rid FROM project_records p, ws WHERE member LIKE '%.json'),
den AS (SELECT r.*, CASE WHEN (r.legalBasis IS NULL OR r.legalBasis = '') AND lb.legalbasis IS NOT NULL AND lb.legalbasis <> '' THEN lb.legalbasis ELSE r.legalBasis END AS lbasis,
  ro.org_names, ro.roles, ro.org_countries, ro.org_country_names, ro.organization_urls, ro.contact_forms, ro.cities,
  rt.topics_codes, rt.topics_desc, rv.euroscivoc_labels, rv.euroscivoc_codes, rl.project_urls
  FROM recs r LEFT JOIN ro ON ro.source = r.source AND ro.id = r.rid LEFT JOIN rt ON rt.source = r.source AND rt.id = r.rid
  LEFT JOIN rv ON rv.source = r.source AND rv.id = r.rid LEFT JOIN rl ON rl.source = r.source AND rl.id = r.rid
  LEFT JOIN lb ON lb.source = r.source AND lb.id = r.rid)
SELECT rec_no, source, rid AS id, lbasis AS legalbasis, org_names, roles, org_countries, org_country_names, organization_urls, contact_forms, cities, topics_codes, topics_desc, euroscivoc_labels, euroscivoc_codes, project_urls FROM den
