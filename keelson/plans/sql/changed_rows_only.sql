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
  LEFT JOIN lb ON lb.source = r.source AND lb.id = r.rid),
c AS (SELECT rid AS id, (CASE WHEN length(replace(replace(nullif(replace(nullif(trim(acronym, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' ')) > 10000 THEN substring(replace(replace(nullif(replace(nullif(trim(acronym, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' '), 1, 9997) || '...' ELSE replace(replace(nullif(replace(nullif(trim(acronym, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' ') END) AS acronym, (CASE WHEN length(replace(replace(nullif(replace(nullif(trim(status, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' ')) > 10000 THEN substring(replace(replace(nullif(replace(nullif(trim(status, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' '), 1, 9997) || '...' ELSE replace(replace(nullif(replace(nullif(trim(status, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' ') END) AS status, (CASE WHEN length(replace(replace(nullif(replace(nullif(trim(title, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' ')) > 10000 THEN substring(replace(replace(nullif(replace(nullif(trim(title, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' '), 1, 9997) || '...' ELSE replace(replace(nullif(replace(nullif(trim(title, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' ') END) AS title, (CASE WHEN length(replace(replace(nullif(replace(nullif(trim(objective, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' ')) > 10000 THEN substring(replace(replace(nullif(replace(nullif(trim(objective, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' '), 1, 9997) || '...' ELSE replace(replace(nullif(replace(nullif(trim(objective, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' ') END) AS objective, (CASE WHEN regexp_full_match(trim(startDate, ws.w), '([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.[0-9]+)?)?)?') AND (regexp_extract(trim(startDate, ws.w), '^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.[0-9]+)?)?)?$', 3) = '' OR (CAST(regexp_extract(trim(startDate, ws.w), '^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.[0-9]+)?)?)?$', 3) AS INT) <= 23 AND CAST(regexp_extract(trim(startDate, ws.w), '^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.[0-9]+)?)?)?$', 4) AS INT) <= 59 AND (regexp_extract(trim(startDate, ws.w), '^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.[0-9]+)?)?)?$', 6) = '' OR CAST(regexp_extract(trim(startDate, ws.w), '^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.[0-9]+)?)?)?$', 6) AS INT) <= 59))) THEN TRY_CAST(regexp_extract(trim(startDate, ws.w), '^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.[0-9]+)?)?)?$', 1) AS DATE) END) AS startdate, (CASE WHEN regexp_full_match(trim(endDate, ws.w), '([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.[0-9]+)?)?)?') AND (regexp_extract(trim(endDate, ws.w), '^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.[0-9]+)?)?)?$', 3) = '' OR (CAST(regexp_extract(trim(endDate, ws.w), '^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.[0-9]+)?)?)?$', 3) AS INT) <= 23 AND CAST(regexp_extract(trim(endDate, ws.w), '^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.[0-9]+)?)?)?$', 4) AS INT) <= 59 AND (regexp_extract(trim(endDate, ws.w), '^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.[0-9]+)?)?)?$', 6) = '' OR CAST(regexp_extract(trim(endDate, ws.w), '^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.[0-9]+)?)?)?$', 6) AS INT) <= 59))) THEN TRY_CAST(regexp_extract(trim(endDate, ws.w), '^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.[0-9]+)?)?)?$', 1) AS DATE) END) AS enddate, (CASE WHEN length(replace(replace(nullif(replace(nullif(trim((CASE WHEN (frameworkProgramme IS NOT NULL AND frameworkProgramme <> '') THEN frameworkProgramme WHEN (programme IS NOT NULL AND programme <> '') THEN programme ELSE frameworkProgramme END), ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' ')) > 10000 THEN substring(replace(replace(nullif(replace(nullif(trim((CASE WHEN (frameworkProgramme IS NOT NULL AND frameworkProgramme <> '') THEN frameworkProgramme WHEN (programme IS NOT NULL AND programme <> '') THEN programme ELSE frameworkProgramme END), ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' '), 1, 9997) || '...' ELSE replace(replace(nullif(replace(nullif(trim((CASE WHEN (frameworkProgramme IS NOT NULL AND frameworkProgramme <> '') THEN frameworkProgramme WHEN (programme IS NOT NULL AND programme <> '') THEN programme ELSE frameworkProgramme END), ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' ') END) AS frameworkprogramme, (CASE WHEN length(replace(replace(nullif(replace(nullif(trim(lbasis, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' ')) > 10000 THEN substring(replace(replace(nullif(replace(nullif(trim(lbasis, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' '), 1, 9997) || '...' ELSE replace(replace(nullif(replace(nullif(trim(lbasis, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' ') END) AS legalbasis, (CASE WHEN length(replace(replace(nullif(replace(nullif(trim(masterCall, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' ')) > 10000 THEN substring(replace(replace(nullif(replace(nullif(trim(masterCall, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' '), 1, 9997) || '...' ELSE replace(replace(nullif(replace(nullif(trim(masterCall, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' ') END) AS mastercall, (CASE WHEN length(replace(replace(nullif(replace(nullif(trim(subCall, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' ')) > 10000 THEN substring(replace(replace(nullif(replace(nullif(trim(subCall, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' '), 1, 9997) || '...' ELSE replace(replace(nullif(replace(nullif(trim(subCall, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' ') END) AS subcall, (CASE WHEN length(replace(replace(nullif(replace(nullif(trim(fundingScheme, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' ')) > 10000 THEN substring(replace(replace(nullif(replace(nullif(trim(fundingScheme, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' '), 1, 9997) || '...' ELSE replace(replace(nullif(replace(nullif(trim(fundingScheme, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' ') END) AS fundingscheme, (CASE WHEN regexp_full_match(trim(ecMaxContribution, ws.w), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(ecMaxContribution, ws.w) AS DOUBLE)) THEN TRY_CAST(trim(ecMaxContribution, ws.w) AS DOUBLE) END) AS ecmaxcontribution, (CASE WHEN regexp_full_match(trim((CASE WHEN ((totalCost IS NOT NULL AND totalCost <> '') AND coalesce((CASE WHEN regexp_full_match(trim(totalCost, ws.w), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(totalCost, ws.w) AS DOUBLE)) THEN TRY_CAST(trim(totalCost, ws.w) AS DOUBLE) END) <> 0, true)) THEN totalCost WHEN ((budget IS NOT NULL AND budget <> '') AND coalesce((CASE WHEN regexp_full_match(trim(budget, ws.w), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(budget, ws.w) AS DOUBLE)) THEN TRY_CAST(trim(budget, ws.w) AS DOUBLE) END) <> 0, true)) THEN budget ELSE totalCost END), ws.w), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim((CASE WHEN ((totalCost IS NOT NULL AND totalCost <> '') AND coalesce((CASE WHEN regexp_full_match(trim(totalCost, ws.w), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(totalCost, ws.w) AS DOUBLE)) THEN TRY_CAST(trim(totalCost, ws.w) AS DOUBLE) END) <> 0, true)) THEN totalCost WHEN ((budget IS NOT NULL AND budget <> '') AND coalesce((CASE WHEN regexp_full_match(trim(budget, ws.w), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(budget, ws.w) AS DOUBLE)) THEN TRY_CAST(trim(budget, ws.w) AS DOUBLE) END) <> 0, true)) THEN budget ELSE totalCost END), ws.w) AS DOUBLE)) THEN TRY_CAST(trim((CASE WHEN ((totalCost IS NOT NULL AND totalCost <> '') AND coalesce((CASE WHEN regexp_full_match(trim(totalCost, ws.w), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(totalCost, ws.w) AS DOUBLE)) THEN TRY_CAST(trim(totalCost, ws.w) AS DOUBLE) END) <> 0, true)) THEN totalCost WHEN ((budget IS NOT NULL AND budget <> '') AND coalesce((CASE WHEN regexp_full_match(trim(budget, ws.w), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(budget, ws.w) AS DOUBLE)) THEN TRY_CAST(trim(budget, ws.w) AS DOUBLE) END) <> 0, true)) THEN budget ELSE totalCost END), ws.w) AS DOUBLE) END) AS totalcost, (CASE WHEN length(replace(replace(nullif(replace(nullif(trim(org_names, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' ')) > 10000 THEN substring(replace(replace(nullif(replace(nullif(trim(org_names, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' '), 1, 9997) || '...' ELSE replace(replace(nullif(replace(nullif(trim(org_names, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' ') END) AS org_names, (CASE WHEN length(replace(replace(nullif(replace(nullif(trim(roles, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' ')) > 10000 THEN substring(replace(replace(nullif(replace(nullif(trim(roles, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' '), 1, 9997) || '...' ELSE replace(replace(nullif(replace(nullif(trim(roles, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' ') END) AS roles, (CASE WHEN length(replace(replace(nullif(replace(nullif(trim(org_countries, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' ')) > 10000 THEN substring(replace(replace(nullif(replace(nullif(trim(org_countries, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' '), 1, 9997) || '...' ELSE replace(replace(nullif(replace(nullif(trim(org_countries, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' ') END) AS org_countries, (CASE WHEN length(replace(replace(nullif(replace(nullif(trim(org_country_names, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' ')) > 10000 THEN substring(replace(replace(nullif(replace(nullif(trim(org_country_names, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' '), 1, 9997) || '...' ELSE replace(replace(nullif(replace(nullif(trim(org_country_names, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' ') END) AS org_country_names, (CASE WHEN length(replace(replace(nullif(replace(nullif(trim(organization_urls, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' ')) > 10000 THEN substring(replace(replace(nullif(replace(nullif(trim(organization_urls, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' '), 1, 9997) || '...' ELSE replace(replace(nullif(replace(nullif(trim(organization_urls, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' ') END) AS organization_urls, (CASE WHEN length(replace(replace(nullif(replace(nullif(trim(contact_forms, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' ')) > 10000 THEN substring(replace(replace(nullif(replace(nullif(trim(contact_forms, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' '), 1, 9997) || '...' ELSE replace(replace(nullif(replace(nullif(trim(contact_forms, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' ') END) AS contact_forms, (CASE WHEN length(replace(replace(nullif(replace(nullif(trim(cities, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' ')) > 10000 THEN substring(replace(replace(nullif(replace(nullif(trim(cities, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' '), 1, 9997) || '...' ELSE replace(replace(nullif(replace(nullif(trim(cities, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' ') END) AS cities, (CASE WHEN length(replace(replace(nullif(replace(nullif(trim(topics_codes, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' ')) > 10000 THEN substring(replace(replace(nullif(replace(nullif(trim(topics_codes, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' '), 1, 9997) || '...' ELSE replace(replace(nullif(replace(nullif(trim(topics_codes, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' ') END) AS topics_codes, (CASE WHEN length(replace(replace(nullif(replace(nullif(trim(topics_desc, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' ')) > 10000 THEN substring(replace(replace(nullif(replace(nullif(trim(topics_desc, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' '), 1, 9997) || '...' ELSE replace(replace(nullif(replace(nullif(trim(topics_desc, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' ') END) AS topics_desc, (CASE WHEN length(replace(replace(nullif(replace(nullif(trim(euroscivoc_labels, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' ')) > 10000 THEN substring(replace(replace(nullif(replace(nullif(trim(euroscivoc_labels, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' '), 1, 9997) || '...' ELSE replace(replace(nullif(replace(nullif(trim(euroscivoc_labels, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' ') END) AS euroscivoc_labels, (CASE WHEN length(replace(replace(nullif(replace(nullif(trim(euroscivoc_codes, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' ')) > 10000 THEN substring(replace(replace(nullif(replace(nullif(trim(euroscivoc_codes, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' '), 1, 9997) || '...' ELSE replace(replace(nullif(replace(nullif(trim(euroscivoc_codes, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' ') END) AS euroscivoc_codes, (CASE WHEN length(replace(replace(nullif(replace(nullif(trim(project_urls, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' ')) > 10000 THEN substring(replace(replace(nullif(replace(nullif(trim(project_urls, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' '), 1, 9997) || '...' ELSE replace(replace(nullif(replace(nullif(trim(project_urls, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' ') END) AS project_urls, (CASE WHEN regexp_full_match(trim(contentUpdateDate, ws.w), '([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.[0-9]+)?)?)?') AND (regexp_extract(trim(contentUpdateDate, ws.w), '^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.[0-9]+)?)?)?$', 3) = '' OR (CAST(regexp_extract(trim(contentUpdateDate, ws.w), '^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.[0-9]+)?)?)?$', 3) AS INT) <= 23 AND CAST(regexp_extract(trim(contentUpdateDate, ws.w), '^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.[0-9]+)?)?)?$', 4) AS INT) <= 59 AND (regexp_extract(trim(contentUpdateDate, ws.w), '^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.[0-9]+)?)?)?$', 6) = '' OR CAST(regexp_extract(trim(contentUpdateDate, ws.w), '^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.[0-9]+)?)?)?$', 6) AS INT) <= 59))) THEN TRY_CAST(regexp_extract(trim(contentUpdateDate, ws.w), '^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.[0-9]+)?)?)?$', 1) AS DATE) END) AS contentupdatedate, (CASE WHEN rcn IS NULL THEN NULL WHEN regexp_full_match(trim(rcn, ws.w), '(?i)[+-]?(nan|inf|infinity)') THEN NULL WHEN regexp_full_match(trim(rcn, ws.w), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN coalesce(CAST(TRY_CAST(CASE WHEN regexp_extract(trim(rcn, ws.w), '^([+-]?)', 1) = '-' THEN '-' ELSE '' END || CASE WHEN regexp_extract(trim(rcn, ws.w), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(trim(rcn, ws.w), '^[+-]?([0-9]*)', 1) END AS BIGINT) AS VARCHAR), rcn) WHEN regexp_full_match(trim(rcn, ws.w), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN coalesce(CAST(TRY_CAST(trunc(TRY_CAST(trim(rcn, ws.w) AS DOUBLE)) AS BIGINT) AS VARCHAR), rcn) ELSE rcn END) AS rcn, (CASE WHEN length(replace(replace(nullif(replace(nullif(trim((CASE WHEN (grantDoi IS NOT NULL AND grantDoi <> '') THEN grantDoi WHEN (doi IS NOT NULL AND doi <> '') THEN doi ELSE grantDoi END), ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' ')) > 10000 THEN substring(replace(replace(nullif(replace(nullif(trim((CASE WHEN (grantDoi IS NOT NULL AND grantDoi <> '') THEN grantDoi WHEN (doi IS NOT NULL AND doi <> '') THEN doi ELSE grantDoi END), ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' '), 1, 9997) || '...' ELSE replace(replace(nullif(replace(nullif(trim((CASE WHEN (grantDoi IS NOT NULL AND grantDoi <> '') THEN grantDoi WHEN (doi IS NOT NULL AND doi <> '') THEN doi ELSE grantDoi END), ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' ') END) AS grantdoi, source AS programmesource, rec_no FROM den, ws),
k AS (SELECT c.*, coalesce(p.priority, 1073741824) AS prio, row_number() OVER (PARTITION BY id ORDER BY coalesce(p.priority, 1073741824), rec_no) AS rn
      FROM c LEFT JOIN programmes p ON p.label = c.programmesource
      WHERE id IS NOT NULL AND (title IS NOT NULL OR acronym IS NOT NULL OR objective IS NOT NULL)),
norm AS (SELECT * FROM k WHERE rn = 1),
d AS (SELECT n.id, t.id IS NULL AS is_new, list_filter([CASE WHEN t.id IS NOT NULL AND n.acronym IS DISTINCT FROM t.acronym THEN 'acronym' END, CASE WHEN t.id IS NOT NULL AND n.cities IS DISTINCT FROM t.cities THEN 'cities' END, CASE WHEN t.id IS NOT NULL AND n.contact_forms IS DISTINCT FROM t.contact_forms THEN 'contact_forms' END, CASE WHEN t.id IS NOT NULL AND n.contentupdatedate IS DISTINCT FROM t.contentupdatedate THEN 'contentupdatedate' END, CASE WHEN t.id IS NOT NULL AND n.ecmaxcontribution IS DISTINCT FROM t.ecmaxcontribution THEN 'ecmaxcontribution' END, CASE WHEN t.id IS NOT NULL AND n.enddate IS DISTINCT FROM t.enddate THEN 'enddate' END, CASE WHEN t.id IS NOT NULL AND n.euroscivoc_codes IS DISTINCT FROM t.euroscivoc_codes THEN 'euroscivoc_codes' END, CASE WHEN t.id IS NOT NULL AND n.euroscivoc_labels IS DISTINCT FROM t.euroscivoc_labels THEN 'euroscivoc_labels' END, CASE WHEN t.id IS NOT NULL AND n.frameworkprogramme IS DISTINCT FROM t.frameworkprogramme THEN 'frameworkprogramme' END, CASE WHEN t.id IS NOT NULL AND n.fundingscheme IS DISTINCT FROM t.fundingscheme THEN 'fundingscheme' END, CASE WHEN t.id IS NOT NULL AND n.grantdoi IS DISTINCT FROM t.grantdoi THEN 'grantdoi' END, CASE WHEN t.id IS NOT NULL AND n.legalbasis IS DISTINCT FROM t.legalbasis THEN 'legalbasis' END, CASE WHEN t.id IS NOT NULL AND n.mastercall IS DISTINCT FROM t.mastercall THEN 'mastercall' END, CASE WHEN t.id IS NOT NULL AND n.objective IS DISTINCT FROM t.objective THEN 'objective' END, CASE WHEN t.id IS NOT NULL AND n.org_countries IS DISTINCT FROM t.org_countries THEN 'org_countries' END, CASE WHEN t.id IS NOT NULL AND n.org_country_names IS DISTINCT FROM t.org_country_names THEN 'org_country_names' END, CASE WHEN t.id IS NOT NULL AND n.org_names IS DISTINCT FROM t.org_names THEN 'org_names' END, CASE WHEN t.id IS NOT NULL AND n.organization_urls IS DISTINCT FROM t.organization_urls THEN 'organization_urls' END, CASE WHEN t.id IS NOT NULL AND n.programmesource IS DISTINCT FROM t.programmesource THEN 'programmesource' END, CASE WHEN t.id IS NOT NULL AND n.project_urls IS DISTINCT FROM t.project_urls THEN 'project_urls' END, CASE WHEN t.id IS NOT NULL AND n.rcn IS DISTINCT FROM t.rcn THEN 'rcn' END, CASE WHEN t.id IS NOT NULL AND n.roles IS DISTINCT FROM t.roles THEN 'roles' END, CASE WHEN t.id IS NOT NULL AND n.startdate IS DISTINCT FROM t.startdate THEN 'startdate' END, CASE WHEN t.id IS NOT NULL AND n.status IS DISTINCT FROM t.status THEN 'status' END, CASE WHEN t.id IS NOT NULL AND n.subcall IS DISTINCT FROM t.subcall THEN 'subcall' END, CASE WHEN t.id IS NOT NULL AND n.title IS DISTINCT FROM t.title THEN 'title' END, CASE WHEN t.id IS NOT NULL AND n.topics_codes IS DISTINCT FROM t.topics_codes THEN 'topics_codes' END, CASE WHEN t.id IS NOT NULL AND n.topics_desc IS DISTINCT FROM t.topics_desc THEN 'topics_desc' END, CASE WHEN t.id IS NOT NULL AND n.totalcost IS DISTINCT FROM t.totalcost THEN 'totalcost' END], lambda x: x IS NOT NULL) AS chg FROM norm n LEFT JOIN target_projects t ON t.id = n.id)
SELECT id, CASE WHEN is_new THEN 'new' ELSE 'changed' END AS change, CASE WHEN NOT is_new THEN array_to_string(chg, ', ') END AS changed_columns
FROM d WHERE is_new OR len(chg) > 0
