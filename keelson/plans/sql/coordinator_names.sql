WITH q AS (WITH ws AS (SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS w),
base AS (SELECT t.*, (CASE WHEN t.projectID IS NULL THEN NULL WHEN regexp_full_match(trim(t.projectID, ws.w), '(?i)[+-]?(nan|inf|infinity)') THEN NULL WHEN regexp_full_match(trim(t.projectID, ws.w), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN coalesce(CAST(TRY_CAST(CASE WHEN regexp_extract(trim(t.projectID, ws.w), '^([+-]?)', 1) = '-' THEN '-' ELSE '' END || CASE WHEN regexp_extract(trim(t.projectID, ws.w), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(trim(t.projectID, ws.w), '^[+-]?([0-9]*)', 1) END AS BIGINT) AS VARCHAR), t.projectID) WHEN regexp_full_match(trim(t.projectID, ws.w), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN coalesce(CAST(TRY_CAST(trunc(TRY_CAST(trim(t.projectID, ws.w) AS DOUBLE)) AS BIGINT) AS VARCHAR), t.projectID) ELSE t.projectID END) AS id FROM org_records t , ws WHERE id IS NOT NULL),
longf AS (SELECT source, id, 0 AS f, trim(v0, ws.w) AS v, rec_no FROM (SELECT source, id, CASE WHEN lower(trim(role, (SELECT w FROM ws))) = 'coordinator' THEN name END AS v0, rec_no FROM base) b2, ws),
firsts AS (SELECT source, id, f, v, min(rec_no) AS o FROM longf WHERE v IS NOT NULL AND v <> '' GROUP BY ALL),
lists AS (SELECT source, id, f, string_agg(v, ' | ' ORDER BY o) AS lst FROM firsts GROUP BY ALL),
grp AS (SELECT DISTINCT source, id FROM base)
SELECT g.source, g.id,
  coalesce(max(CASE WHEN f = 0 THEN lst END), '') AS coordinator_names
FROM grp g LEFT JOIN lists l ON l.source = g.source AND l.id = g.id
GROUP BY g.source, g.id)
SELECT source, id, coordinator_names, CAST(CASE WHEN coordinator_names = '' THEN 0 ELSE len(string_split(coordinator_names, ' | ')) END AS INT) AS coordinators FROM q
