WITH v AS (SELECT 'programmesource' AS column_name, programmesource AS value FROM target_projects
  UNION ALL SELECT 'frameworkprogramme', frameworkprogramme FROM target_projects),
c AS (SELECT column_name, value, CAST(count(*) AS BIGINT) AS rows FROM v WHERE value IS NOT NULL GROUP BY ALL)
SELECT column_name, value, rows, CAST(row_number() OVER (PARTITION BY column_name ORDER BY rows DESC, value) AS INT) AS rank FROM c
