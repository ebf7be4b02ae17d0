WITH ws AS (SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS w),
co_b AS (SELECT t.*, (CASE WHEN t.projectID IS NULL THEN NULL WHEN regexp_full_match(trim(t.projectID, ws.w), '(?i)[+-]?(nan|inf|infinity)') THEN NULL WHEN regexp_full_match(trim(t.projectID, ws.w), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN coalesce(CAST(TRY_CAST(CASE WHEN regexp_extract(trim(t.projectID, ws.w), '^([+-]?)', 1) = '-' THEN '-' ELSE '' END || CASE WHEN regexp_extract(trim(t.projectID, ws.w), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(trim(t.projectID, ws.w), '^[+-]?([0-9]*)', 1) END AS BIGINT) AS VARCHAR), t.projectID) WHEN regexp_full_match(trim(t.projectID, ws.w), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN coalesce(CAST(TRY_CAST(trunc(TRY_CAST(trim(t.projectID, ws.w) AS DOUBLE)) AS BIGINT) AS VARCHAR), t.projectID) ELSE t.projectID END) AS id FROM org_records t, ws WHERE t.member LIKE '%.csv'),
co_l AS (SELECT source, id, 0 AS f, trim(v0, ws.w) AS v, rec_no FROM (SELECT source, id, name AS v0, rec_no FROM co_b) b2, ws UNION ALL SELECT source, id, 1 AS f, trim(v0, ws.w) AS v, rec_no FROM (SELECT source, id, country AS v0, rec_no FROM co_b) b2, ws),
co_f AS (SELECT source, id, f, v, min(rec_no) AS o FROM co_l WHERE v IS NOT NULL AND v <> '' GROUP BY ALL),
co_s AS (SELECT source, id, f, string_agg(v, ' | ' ORDER BY o) AS lst FROM co_f GROUP BY ALL),
co AS (SELECT g.source, g.id, coalesce(max(CASE WHEN f = 0 THEN lst END), '') AS org_names, coalesce(max(CASE WHEN f = 1 THEN lst END), '') AS org_countries FROM (SELECT DISTINCT source, id FROM co_b WHERE id IS NOT NULL) g LEFT JOIN co_s l ON l.source = g.source AND l.id = g.id GROUP BY g.source, g.id),
cc_b AS (SELECT t.*, (CASE WHEN t.projectID IS NULL THEN NULL WHEN regexp_full_match(trim(t.projectID, ws.w), '(?i)[+-]?(nan|inf|infinity)') THEN NULL WHEN regexp_full_match(trim(t.projectID, ws.w), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN coalesce(CAST(TRY_CAST(CASE WHEN regexp_extract(trim(t.projectID, ws.w), '^([+-]?)', 1) = '-' THEN '-' ELSE '' END || CASE WHEN regexp_extract(trim(t.projectID, ws.w), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(trim(t.projectID, ws.w), '^[+-]?([0-9]*)', 1) END AS BIGINT) AS VARCHAR), t.projectID) WHEN regexp_full_match(trim(t.projectID, ws.w), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN coalesce(CAST(TRY_CAST(trunc(TRY_CAST(trim(t.projectID, ws.w) AS DOUBLE)) AS BIGINT) AS VARCHAR), t.projectID) ELSE t.projectID END) AS id FROM org_records t, ws WHERE t.member LIKE '%.csv'),
cc_l AS (SELECT source, id, 0 AS f, trim(v0, ws.w) AS v, rec_no FROM (SELECT source, id, CASE WHEN lower(trim(role, (SELECT w FROM ws))) = 'coordinator' THEN name END AS v0, rec_no FROM cc_b) b2, ws),
cc_f AS (SELECT source, id, f, v, min(rec_no) AS o FROM cc_l WHERE v IS NOT NULL AND v <> '' GROUP BY ALL),
cc_s AS (SELECT source, id, f, string_agg(v, ' | ' ORDER BY o) AS lst FROM cc_f GROUP BY ALL),
cc AS (SELECT g.source, g.id, coalesce(max(CASE WHEN f = 0 THEN lst END), '') AS coordinator_names FROM (SELECT DISTINCT source, id FROM cc_b WHERE id IS NOT NULL) g LEFT JOIN cc_s l ON l.source = g.source AND l.id = g.id GROUP BY g.source, g.id),
ct_b AS (SELECT t.*, (CASE WHEN t.projectID IS NULL THEN NULL WHEN regexp_full_match(trim(t.projectID, ws.w), '(?i)[+-]?(nan|inf|infinity)') THEN NULL WHEN regexp_full_match(trim(t.projectID, ws.w), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN coalesce(CAST(TRY_CAST(CASE WHEN regexp_extract(trim(t.projectID, ws.w), '^([+-]?)', 1) = '-' THEN '-' ELSE '' END || CASE WHEN regexp_extract(trim(t.projectID, ws.w), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(trim(t.projectID, ws.w), '^[+-]?([0-9]*)', 1) END AS BIGINT) AS VARCHAR), t.projectID) WHEN regexp_full_match(trim(t.projectID, ws.w), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN coalesce(CAST(TRY_CAST(trunc(TRY_CAST(trim(t.projectID, ws.w) AS DOUBLE)) AS BIGINT) AS VARCHAR), t.projectID) ELSE t.projectID END) AS id FROM topic_records t, ws WHERE t.member LIKE '%.csv'),
ct_l AS (SELECT source, id, 0 AS f, trim(v0, ws.w) AS v, rec_no FROM (SELECT source, id, code AS v0, rec_no FROM ct_b) b2, ws UNION ALL SELECT source, id, 1 AS f, trim(v0, ws.w) AS v, rec_no FROM (SELECT source, id, description AS v0, rec_no FROM ct_b) b2, ws),
ct_f AS (SELECT source, id, f, v, min(rec_no) AS o FROM ct_l WHERE v IS NOT NULL AND v <> '' GROUP BY ALL),
ct_s AS (SELECT source, id, f, string_agg(v, ' | ' ORDER BY o) AS lst FROM ct_f GROUP BY ALL),
ct AS (SELECT g.source, g.id, coalesce(max(CASE WHEN f = 0 THEN lst END), '') AS topics_codes, coalesce(max(CASE WHEN f = 1 THEN lst END), '') AS topics_desc FROM (SELECT DISTINCT source, id FROM ct_b WHERE id IS NOT NULL) g LEFT JOIN ct_s l ON l.source = g.source AND l.id = g.id GROUP BY g.source, g.id),
cv_b AS (SELECT t.*, (CASE WHEN t.projectID IS NULL THEN NULL WHEN regexp_full_match(trim(t.projectID, ws.w), '(?i)[+-]?(nan|inf|infinity)') THEN NULL WHEN regexp_full_match(trim(t.projectID, ws.w), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN coalesce(CAST(TRY_CAST(CASE WHEN regexp_extract(trim(t.projectID, ws.w), '^([+-]?)', 1) = '-' THEN '-' ELSE '' END || CASE WHEN regexp_extract(trim(t.projectID, ws.w), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(trim(t.projectID, ws.w), '^[+-]?([0-9]*)', 1) END AS BIGINT) AS VARCHAR), t.projectID) WHEN regexp_full_match(trim(t.projectID, ws.w), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN coalesce(CAST(TRY_CAST(trunc(TRY_CAST(trim(t.projectID, ws.w) AS DOUBLE)) AS BIGINT) AS VARCHAR), t.projectID) ELSE t.projectID END) AS id FROM vocab_records t, ws WHERE t.member LIKE '%.csv'),
cv_l AS (SELECT source, id, 0 AS f, trim(v0, ws.w) AS v, rec_no FROM (SELECT source, id, code AS v0, rec_no FROM cv_b) b2, ws UNION ALL SELECT source, id, 1 AS f, trim(v0, ws.w) AS v, rec_no FROM (SELECT source, id, label AS v0, rec_no FROM cv_b) b2, ws),
cv_f AS (SELECT source, id, f, v, min(rec_no) AS o FROM cv_l WHERE v IS NOT NULL AND v <> '' GROUP BY ALL),
cv_s AS (SELECT source, id, f, string_agg(v, ' | ' ORDER BY o) AS lst FROM cv_f GROUP BY ALL),
cv AS (SELECT g.source, g.id, coalesce(max(CASE WHEN f = 0 THEN lst END), '') AS euroscivoc_codes, coalesce(max(CASE WHEN f = 1 THEN lst END), '') AS euroscivoc_labels FROM (SELECT DISTINCT source, id FROM cv_b WHERE id IS NOT NULL) g LEFT JOIN cv_s l ON l.source = g.source AND l.id = g.id GROUP BY g.source, g.id),
cl_b AS (SELECT t.*, (CASE WHEN t.projectID IS NULL THEN NULL WHEN regexp_full_match(trim(t.projectID, ws.w), '(?i)[+-]?(nan|inf|infinity)') THEN NULL WHEN regexp_full_match(trim(t.projectID, ws.w), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN coalesce(CAST(TRY_CAST(CASE WHEN regexp_extract(trim(t.projectID, ws.w), '^([+-]?)', 1) = '-' THEN '-' ELSE '' END || CASE WHEN regexp_extract(trim(t.projectID, ws.w), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(trim(t.projectID, ws.w), '^[+-]?([0-9]*)', 1) END AS BIGINT) AS VARCHAR), t.projectID) WHEN regexp_full_match(trim(t.projectID, ws.w), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN coalesce(CAST(TRY_CAST(trunc(TRY_CAST(trim(t.projectID, ws.w) AS DOUBLE)) AS BIGINT) AS VARCHAR), t.projectID) ELSE t.projectID END) AS id FROM link_records t, ws WHERE t.member LIKE '%.csv'),
cl_l AS (SELECT source, id, 0 AS f, trim(v0, ws.w) AS v, rec_no FROM (SELECT source, id, physUrl AS v0, rec_no FROM cl_b) b2, ws),
cl_f AS (SELECT source, id, f, v, min(rec_no) AS o FROM cl_l WHERE v IS NOT NULL AND v <> '' GROUP BY ALL),
cl_s AS (SELECT source, id, f, string_agg(v, ' | ' ORDER BY o) AS lst FROM cl_f GROUP BY ALL),
cl AS (SELECT g.source, g.id, coalesce(max(CASE WHEN f = 0 THEN lst END), '') AS project_urls FROM (SELECT DISTINCT source, id FROM cl_b WHERE id IS NOT NULL) g LEFT JOIN cl_s l ON l.source = g.source AND l.id = g.id GROUP BY g.source, g.id),
pr AS (SELECT t.*, (CASE WHEN (t.id IS NOT NULL AND t.id <> '') THEN (CASE WHEN t.id IS NULL THEN NULL WHEN regexp_full_match(trim(t.id, ws.w), '(?i)[+-]?(nan|inf|infinity)') THEN NULL WHEN regexp_full_match(trim(t.id, ws.w), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN coalesce(CAST(TRY_CAST(CASE WHEN regexp_extract(trim(t.id, ws.w), '^([+-]?)', 1) = '-' THEN '-' ELSE '' END || CASE WHEN regexp_extract(trim(t.id, ws.w), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(trim(t.id, ws.w), '^[+-]?([0-9]*)', 1) END AS BIGINT) AS VARCHAR), t.id) WHEN regexp_full_match(trim(t.id, ws.w), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN coalesce(CAST(TRY_CAST(trunc(TRY_CAST(trim(t.id, ws.w) AS DOUBLE)) AS BIGINT) AS VARCHAR), t.id) ELSE t.id END) ELSE (CASE WHEN t.projectID IS NULL THEN NULL WHEN regexp_full_match(trim(t.projectID, ws.w), '(?i)[+-]?(nan|inf|infinity)') THEN NULL WHEN regexp_full_match(trim(t.projectID, ws.w), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN coalesce(CAST(TRY_CAST(CASE WHEN regexp_extract(trim(t.projectID, ws.w), '^([+-]?)', 1) = '-' THEN '-' ELSE '' END || CASE WHEN regexp_extract(trim(t.projectID, ws.w), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(trim(t.projectID, ws.w), '^[+-]?([0-9]*)', 1) END AS BIGINT) AS VARCHAR), t.projectID) WHEN regexp_full_match(trim(t.projectID, ws.w), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN coalesce(CAST(TRY_CAST(trunc(TRY_CAST(trim(t.projectID, ws.w) AS DOUBLE)) AS BIGINT) AS VARCHAR), t.projectID) ELSE t.projectID END) END) AS rid, coalesce(g.priority, 1073741824) AS prio
       FROM project_records t LEFT JOIN programmes g ON g.label = t.source, ws WHERE t.member LIKE '%.csv'),
lastrec AS (SELECT * FROM (SELECT pr.*, row_number() OVER (PARTITION BY rid ORDER BY rec_no DESC) AS rn FROM pr WHERE rid IS NOT NULL) WHERE rn = 1),
p AS (SELECT * FROM lastrec)
SELECT p.rid AS id, nullif(CASE WHEN length(regexp_replace(replace(acronym, chr(0), ''), '\r\n|[\r\n\t]', ' ', 'g')) > 50000 THEN substring(regexp_replace(replace(acronym, chr(0), ''), '\r\n|[\r\n\t]', ' ', 'g'), 1, 50000) || '...' ELSE regexp_replace(replace(acronym, chr(0), ''), '\r\n|[\r\n\t]', ' ', 'g') END, '') AS acronym, nullif(CASE WHEN length(regexp_replace(replace(status, chr(0), ''), '\r\n|[\r\n\t]', ' ', 'g')) > 50000 THEN substring(regexp_replace(replace(status, chr(0), ''), '\r\n|[\r\n\t]', ' ', 'g'), 1, 50000) || '...' ELSE regexp_replace(replace(status, chr(0), ''), '\r\n|[\r\n\t]', ' ', 'g') END, '') AS status, nullif(CASE WHEN length(regexp_replace(replace(title, chr(0), ''), '\r\n|[\r\n\t]', ' ', 'g')) > 50000 THEN substring(regexp_replace(replace(title, chr(0), ''), '\r\n|[\r\n\t]', ' ', 'g'), 1, 50000) || '...' ELSE regexp_replace(replace(title, chr(0), ''), '\r\n|[\r\n\t]', ' ', 'g') END, '') AS title, nullif(CASE WHEN length(regexp_replace(replace(objective, chr(0), ''), '\r\n|[\r\n\t]', ' ', 'g')) > 50000 THEN substring(regexp_replace(replace(objective, chr(0), ''), '\r\n|[\r\n\t]', ' ', 'g'), 1, 50000) || '...' ELSE regexp_replace(replace(objective, chr(0), ''), '\r\n|[\r\n\t]', ' ', 'g') END, '') AS objective, (CASE WHEN regexp_full_match(trim(startDate, ws.w), '([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.[0-9]+)?)?)?') AND (regexp_extract(trim(startDate, ws.w), '^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.[0-9]+)?)?)?$', 3) = '' OR (CAST(regexp_extract(trim(startDate, ws.w), '^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.[0-9]+)?)?)?$', 3) AS INT) <= 23 AND CAST(regexp_extract(trim(startDate, ws.w), '^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.[0-9]+)?)?)?$', 4) AS INT) <= 59 AND (regexp_extract(trim(startDate, ws.w), '^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.[0-9]+)?)?)?$', 6) = '' OR CAST(regexp_extract(trim(startDate, ws.w), '^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.[0-9]+)?)?)?$', 6) AS INT) <= 59))) THEN TRY_CAST(regexp_extract(trim(startDate, ws.w), '^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.[0-9]+)?)?)?$', 1) AS DATE) END) AS startdate, (CASE WHEN regexp_full_match(trim(endDate, ws.w), '([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.[0-9]+)?)?)?') AND (regexp_extract(trim(endDate, ws.w), '^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.[0-9]+)?)?)?$', 3) = '' OR (CAST(regexp_extract(trim(endDate, ws.w), '^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.[0-9]+)?)?)?$', 3) AS INT) <= 23 AND CAST(regexp_extract(trim(endDate, ws.w), '^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.[0-9]+)?)?)?$', 4) AS INT) <= 59 AND (regexp_extract(trim(endDate, ws.w), '^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.[0-9]+)?)?)?$', 6) = '' OR CAST(regexp_extract(trim(endDate, ws.w), '^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.[0-9]+)?)?)?$', 6) AS INT) <= 59))) THEN TRY_CAST(regexp_extract(trim(endDate, ws.w), '^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.[0-9]+)?)?)?$', 1) AS DATE) END) AS enddate, nullif(CASE WHEN length(regexp_replace(replace((CASE WHEN (frameworkProgramme IS NOT NULL AND frameworkProgramme <> '') THEN frameworkProgramme WHEN (programme IS NOT NULL AND programme <> '') THEN programme ELSE frameworkProgramme END), chr(0), ''), '\r\n|[\r\n\t]', ' ', 'g')) > 50000 THEN substring(regexp_replace(replace((CASE WHEN (frameworkProgramme IS NOT NULL AND frameworkProgramme <> '') THEN frameworkProgramme WHEN (programme IS NOT NULL AND programme <> '') THEN programme ELSE frameworkProgramme END), chr(0), ''), '\r\n|[\r\n\t]', ' ', 'g'), 1, 50000) || '...' ELSE regexp_replace(replace((CASE WHEN (frameworkProgramme IS NOT NULL AND frameworkProgramme <> '') THEN frameworkProgramme WHEN (programme IS NOT NULL AND programme <> '') THEN programme ELSE frameworkProgramme END), chr(0), ''), '\r\n|[\r\n\t]', ' ', 'g') END, '') AS frameworkprogramme, nullif(CASE WHEN length(regexp_replace(replace(legalBasis, chr(0), ''), '\r\n|[\r\n\t]', ' ', 'g')) > 50000 THEN substring(regexp_replace(replace(legalBasis, chr(0), ''), '\r\n|[\r\n\t]', ' ', 'g'), 1, 50000) || '...' ELSE regexp_replace(replace(legalBasis, chr(0), ''), '\r\n|[\r\n\t]', ' ', 'g') END, '') AS legalbasis, nullif(CASE WHEN length(regexp_replace(replace(masterCall, chr(0), ''), '\r\n|[\r\n\t]', ' ', 'g')) > 50000 THEN substring(regexp_replace(replace(masterCall, chr(0), ''), '\r\n|[\r\n\t]', ' ', 'g'), 1, 50000) || '...' ELSE regexp_replace(replace(masterCall, chr(0), ''), '\r\n|[\r\n\t]', ' ', 'g') END, '') AS mastercall, nullif(CASE WHEN length(regexp_replace(replace(subCall, chr(0), ''), '\r\n|[\r\n\t]', ' ', 'g')) > 50000 THEN substring(regexp_replace(replace(subCall, chr(0), ''), '\r\n|[\r\n\t]', ' ', 'g'), 1, 50000) || '...' ELSE regexp_replace(replace(subCall, chr(0), ''), '\r\n|[\r\n\t]', ' ', 'g') END, '') AS subcall, nullif(CASE WHEN length(regexp_replace(replace(fundingScheme, chr(0), ''), '\r\n|[\r\n\t]', ' ', 'g')) > 50000 THEN substring(regexp_replace(replace(fundingScheme, chr(0), ''), '\r\n|[\r\n\t]', ' ', 'g'), 1, 50000) || '...' ELSE regexp_replace(replace(fundingScheme, chr(0), ''), '\r\n|[\r\n\t]', ' ', 'g') END, '') AS fundingscheme, (CASE WHEN regexp_full_match(trim(ecMaxContribution, ws.w), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(ecMaxContribution, ws.w) AS DOUBLE)) THEN TRY_CAST(trim(ecMaxContribution, ws.w) AS DOUBLE) END) AS ecmaxcontribution, (CASE WHEN regexp_full_match(trim((CASE WHEN ((totalCost IS NOT NULL AND totalCost <> '') AND coalesce((CASE WHEN regexp_full_match(trim(totalCost, ws.w), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(totalCost, ws.w) AS DOUBLE)) THEN TRY_CAST(trim(totalCost, ws.w) AS DOUBLE) END) <> 0, true)) THEN totalCost WHEN ((budget IS NOT NULL AND budget <> '') AND coalesce((CASE WHEN regexp_full_match(trim(budget, ws.w), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(budget, ws.w) AS DOUBLE)) THEN TRY_CAST(trim(budget, ws.w) AS DOUBLE) END) <> 0, true)) THEN budget ELSE totalCost END), ws.w), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim((CASE WHEN ((totalCost IS NOT NULL AND totalCost <> '') AND coalesce((CASE WHEN regexp_full_match(trim(totalCost, ws.w), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(totalCost, ws.w) AS DOUBLE)) THEN TRY_CAST(trim(totalCost, ws.w) AS DOUBLE) END) <> 0, true)) THEN totalCost WHEN ((budget IS NOT NULL AND budget <> '') AND coalesce((CASE WHEN regexp_full_match(trim(budget, ws.w), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(budget, ws.w) AS DOUBLE)) THEN TRY_CAST(trim(budget, ws.w) AS DOUBLE) END) <> 0, true)) THEN budget ELSE totalCost END), ws.w) AS DOUBLE)) THEN TRY_CAST(trim((CASE WHEN ((totalCost IS NOT NULL AND totalCost <> '') AND coalesce((CASE WHEN regexp_full_match(trim(totalCost, ws.w), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(totalCost, ws.w) AS DOUBLE)) THEN TRY_CAST(trim(totalCost, ws.w) AS DOUBLE) END) <> 0, true)) THEN totalCost WHEN ((budget IS NOT NULL AND budget <> '') AND coalesce((CASE WHEN regexp_full_match(trim(budget, ws.w), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(budget, ws.w) AS DOUBLE)) THEN TRY_CAST(trim(budget, ws.w) AS DOUBLE) END) <> 0, true)) THEN budget ELSE totalCost END), ws.w) AS DOUBLE) END) AS totalcost, coalesce(co.org_names, '') AS org_names, coalesce(cc.coordinator_names, '') AS coordinator_names, coalesce(co.org_countries, '') AS org_countries, coalesce(ct.topics_codes, '') AS topics_codes, coalesce(ct.topics_desc, '') AS topics_desc, coalesce(cv.euroscivoc_labels, '') AS euroscivoc_labels, coalesce(cv.euroscivoc_codes, '') AS euroscivoc_codes, coalesce(cl.project_urls, '') AS project_urls, (CASE WHEN regexp_full_match(trim(contentUpdateDate, ws.w), '([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.[0-9]+)?)?)?') AND (regexp_extract(trim(contentUpdateDate, ws.w), '^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.[0-9]+)?)?)?$', 3) = '' OR (CAST(regexp_extract(trim(contentUpdateDate, ws.w), '^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.[0-9]+)?)?)?$', 3) AS INT) <= 23 AND CAST(regexp_extract(trim(contentUpdateDate, ws.w), '^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.[0-9]+)?)?)?$', 4) AS INT) <= 59 AND (regexp_extract(trim(contentUpdateDate, ws.w), '^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.[0-9]+)?)?)?$', 6) = '' OR CAST(regexp_extract(trim(contentUpdateDate, ws.w), '^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.[0-9]+)?)?)?$', 6) AS INT) <= 59))) THEN TRY_CAST(regexp_extract(trim(contentUpdateDate, ws.w), '^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.[0-9]+)?)?)?$', 1) AS DATE) END) AS contentupdatedate, (CASE WHEN rcn IS NULL THEN NULL WHEN regexp_full_match(trim(rcn, ws.w), '(?i)[+-]?(nan|inf|infinity)') THEN NULL WHEN regexp_full_match(trim(rcn, ws.w), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN coalesce(CAST(TRY_CAST(CASE WHEN regexp_extract(trim(rcn, ws.w), '^([+-]?)', 1) = '-' THEN '-' ELSE '' END || CASE WHEN regexp_extract(trim(rcn, ws.w), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(trim(rcn, ws.w), '^[+-]?([0-9]*)', 1) END AS BIGINT) AS VARCHAR), rcn) WHEN regexp_full_match(trim(rcn, ws.w), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN coalesce(CAST(TRY_CAST(trunc(TRY_CAST(trim(rcn, ws.w) AS DOUBLE)) AS BIGINT) AS VARCHAR), rcn) ELSE rcn END) AS rcn, nullif(CASE WHEN length(regexp_replace(replace((CASE WHEN (grantDoi IS NOT NULL AND grantDoi <> '') THEN grantDoi WHEN (doi IS NOT NULL AND doi <> '') THEN doi ELSE grantDoi END), chr(0), ''), '\r\n|[\r\n\t]', ' ', 'g')) > 50000 THEN substring(regexp_replace(replace((CASE WHEN (grantDoi IS NOT NULL AND grantDoi <> '') THEN grantDoi WHEN (doi IS NOT NULL AND doi <> '') THEN doi ELSE grantDoi END), chr(0), ''), '\r\n|[\r\n\t]', ' ', 'g'), 1, 50000) || '...' ELSE regexp_replace(replace((CASE WHEN (grantDoi IS NOT NULL AND grantDoi <> '') THEN grantDoi WHEN (doi IS NOT NULL AND doi <> '') THEN doi ELSE grantDoi END), chr(0), ''), '\r\n|[\r\n\t]', ' ', 'g') END, '') AS grantdoi, p.source AS programmesource
FROM p, ws LEFT JOIN co ON co.source = p.source AND co.id = p.rid LEFT JOIN cc ON cc.source = p.source AND cc.id = p.rid
LEFT JOIN ct ON ct.source = p.source AND ct.id = p.rid LEFT JOIN cv ON cv.source = p.source AND cv.id = p.rid
LEFT JOIN cl ON cl.source = p.source AND cl.id = p.rid
