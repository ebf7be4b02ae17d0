WITH ws AS (SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS w),
r AS (SELECT source, (CASE WHEN (id IS NOT NULL AND id <> '') THEN (CASE WHEN id IS NULL THEN NULL WHEN regexp_full_match(trim(id, ws.w), '(?i)[+-]?(nan|inf|infinity)') THEN NULL WHEN regexp_full_match(trim(id, ws.w), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN coalesce(CAST(TRY_CAST(CASE WHEN regexp_extract(trim(id, ws.w), '^([+-]?)', 1) = '-' THEN '-' ELSE '' END || CASE WHEN regexp_extract(trim(id, ws.w), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(trim(id, ws.w), '^[+-]?([0-9]*)', 1) END AS BIGINT) AS VARCHAR), id) WHEN regexp_full_match(trim(id, ws.w), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN coalesce(CAST(TRY_CAST(trunc(TRY_CAST(trim(id, ws.w) AS DOUBLE)) AS BIGINT) AS VARCHAR), id) ELSE id END) ELSE (CASE WHEN projectID IS NULL THEN NULL WHEN regexp_full_match(trim(projectID, ws.w), '(?i)[+-]?(nan|inf|infinity)') THEN NULL WHEN regexp_full_match(trim(projectID, ws.w), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN coalesce(CAST(TRY_CAST(CASE WHEN regexp_extract(trim(projectID, ws.w), '^([+-]?)', 1) = '-' THEN '-' ELSE '' END || CASE WHEN regexp_extract(trim(projectID, ws.w), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(trim(projectID, ws.w), '^[+-]?([0-9]*)', 1) END AS BIGINT) AS VARCHAR), projectID) WHEN regexp_full_match(trim(projectID, ws.w), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN coalesce(CAST(TRY_CAST(trunc(TRY_CAST(trim(projectID, ws.w) AS DOUBLE)) AS BIGINT) AS VARCHAR), projectID) ELSE projectID END) END) AS id FROM project_records, ws),
ps AS (SELECT r.id, r.source, coalesce(p.priority, 1073741824) AS pr, count(*) AS n FROM r LEFT JOIN programmes p ON p.label = r.source WHERE r.id IS NOT NULL GROUP BY ALL),
d AS (SELECT id, string_agg(source, ' | ' ORDER BY pr, source) AS sources, CAST(sum(n) AS BIGINT) AS records FROM ps GROUP BY id HAVING count(*) >= 2),
k AS (SELECT rec_no, source, (CASE WHEN (id IS NOT NULL AND id <> '') THEN (CASE WHEN id IS NULL THEN NULL WHEN regexp_full_match(trim(id, ws.w), '(?i)[+-]?(nan|inf|infinity)') THEN NULL WHEN regexp_full_match(trim(id, ws.w), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN coalesce(CAST(TRY_CAST(CASE WHEN regexp_extract(trim(id, ws.w), '^([+-]?)', 1) = '-' THEN '-' ELSE '' END || CASE WHEN regexp_extract(trim(id, ws.w), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(trim(id, ws.w), '^[+-]?([0-9]*)', 1) END AS BIGINT) AS VARCHAR), id) WHEN regexp_full_match(trim(id, ws.w), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN coalesce(CAST(TRY_CAST(trunc(TRY_CAST(trim(id, ws.w) AS DOUBLE)) AS BIGINT) AS VARCHAR), id) ELSE id END) ELSE (CASE WHEN projectID IS NULL THEN NULL WHEN regexp_full_match(trim(projectID, ws.w), '(?i)[+-]?(nan|inf|infinity)') THEN NULL WHEN regexp_full_match(trim(projectID, ws.w), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN coalesce(CAST(TRY_CAST(CASE WHEN regexp_extract(trim(projectID, ws.w), '^([+-]?)', 1) = '-' THEN '-' ELSE '' END || CASE WHEN regexp_extract(trim(projectID, ws.w), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(trim(projectID, ws.w), '^[+-]?([0-9]*)', 1) END AS BIGINT) AS VARCHAR), projectID) WHEN regexp_full_match(trim(projectID, ws.w), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN coalesce(CAST(TRY_CAST(trunc(TRY_CAST(trim(projectID, ws.w) AS DOUBLE)) AS BIGINT) AS VARCHAR), projectID) ELSE projectID END) END) AS id FROM project_records, ws WHERE ((CASE WHEN length(replace(replace(nullif(replace(nullif(trim(title, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' ')) > 10000 THEN substring(replace(replace(nullif(replace(nullif(trim(title, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' '), 1, 9997) || '...' ELSE replace(replace(nullif(replace(nullif(trim(title, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' ') END) IS NOT NULL OR (CASE WHEN length(replace(replace(nullif(replace(nullif(trim(acronym, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' ')) > 10000 THEN substring(replace(replace(nullif(replace(nullif(trim(acronym, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' '), 1, 9997) || '...' ELSE replace(replace(nullif(replace(nullif(trim(acronym, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' ') END) IS NOT NULL OR (CASE WHEN length(replace(replace(nullif(replace(nullif(trim(objective, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' ')) > 10000 THEN substring(replace(replace(nullif(replace(nullif(trim(objective, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' '), 1, 9997) || '...' ELSE replace(replace(nullif(replace(nullif(trim(objective, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' ') END) IS NOT NULL)),
kr AS (SELECT k.id, k.source, row_number() OVER (PARTITION BY k.id ORDER BY coalesce(p.priority, 1073741824), rec_no) AS rn FROM k LEFT JOIN programmes p ON p.label = k.source WHERE k.id IS NOT NULL)
SELECT d.id, d.sources, d.records, kr.source AS kept_source FROM d LEFT JOIN kr ON kr.id = d.id AND kr.rn = 1
