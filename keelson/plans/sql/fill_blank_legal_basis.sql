WITH ws AS (SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS w),
lbase AS (SELECT t.*, (CASE WHEN t.projectID IS NULL THEN NULL WHEN regexp_full_match(trim(t.projectID, ws.w), '(?i)[+-]?(nan|inf|infinity)') THEN NULL WHEN regexp_full_match(trim(t.projectID, ws.w), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN coalesce(CAST(TRY_CAST(CASE WHEN regexp_extract(trim(t.projectID, ws.w), '^([+-]?)', 1) = '-' THEN '-' ELSE '' END || CASE WHEN regexp_extract(trim(t.projectID, ws.w), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(trim(t.projectID, ws.w), '^[+-]?([0-9]*)', 1) END AS BIGINT) AS VARCHAR), t.projectID) WHEN regexp_full_match(trim(t.projectID, ws.w), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN coalesce(CAST(TRY_CAST(trunc(TRY_CAST(trim(t.projectID, ws.w) AS DOUBLE)) AS BIGINT) AS VARCHAR), t.projectID) ELSE t.projectID END) AS id FROM legal_records t, ws WHERE t.member LIKE '%.json'),
lr AS (SELECT source, id, legalBasis, row_number() OVER (PARTITION BY source, id ORDER BY rec_no) rn FROM lbase WHERE id IS NOT NULL)
,
flb AS (SELECT source, id, coalesce(legalBasis, '') AS legalbasis FROM lr WHERE rn = 1),
recs AS (SELECT rec_no, source, legalBasis, (CASE WHEN id IS NULL OR id = '' THEN (CASE WHEN projectID IS NULL THEN NULL WHEN regexp_full_match(trim(projectID, ws.w), '(?i)[+-]?(nan|inf|infinity)') THEN NULL WHEN regexp_full_match(trim(projectID, ws.w), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN coalesce(CAST(TRY_CAST(CASE WHEN regexp_extract(trim(projectID, ws.w), '^([+-]?)', 1) = '-' THEN '-' ELSE '' END || CASE WHEN regexp_extract(trim(projectID, ws.w), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(trim(projectID, ws.w), '^[+-]?([0-9]*)', 1) END AS BIGINT) AS VARCHAR), projectID) WHEN regexp_full_match(trim(projectID, ws.w), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN coalesce(CAST(TRY_CAST(trunc(TRY_CAST(trim(projectID, ws.w) AS DOUBLE)) AS BIGINT) AS VARCHAR), projectID) ELSE projectID END) ELSE (CASE WHEN id IS NULL THEN NULL WHEN regexp_full_match(trim(id, ws.w), '(?i)[+-]?(nan|inf|infinity)') THEN NULL WHEN regexp_full_match(trim(id, ws.w), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN coalesce(CAST(TRY_CAST(CASE WHEN regexp_extract(trim(id, ws.w), '^([+-]?)', 1) = '-' THEN '-' ELSE '' END || CASE WHEN regexp_extract(trim(id, ws.w), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(trim(id, ws.w), '^[+-]?([0-9]*)', 1) END AS BIGINT) AS VARCHAR), id) WHEN regexp_full_match(trim(id, ws.w), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN coalesce(CAST(TRY_CAST(trunc(TRY_CAST(trim(id, ws.w) AS DOUBLE)) AS BIGINT) AS VARCHAR), id) ELSE id END) END) AS id FROM project_records, ws WHERE member LIKE '%.json')
SELECT r.rec_no, r.id, CASE WHEN (r.legalBasis IS NULL OR r.legalBasis = '') AND f.legalbasis IS NOT NULL AND f.legalbasis <> '' THEN f.legalbasis ELSE r.legalBasis END AS legalbasis
FROM recs r LEFT JOIN flb f ON f.source = r.source AND f.id = r.id
