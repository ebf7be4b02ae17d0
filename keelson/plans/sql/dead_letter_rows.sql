WITH l AS (SELECT DISTINCT * FROM load_attempts),
g AS (SELECT run_id, id, count_if(coalesce(status_code IN (200, 201, 204), false)) AS okn, min(CASE WHEN attempt_kind = 'batch' AND NOT coalesce(status_code IN (200, 201, 204), false) THEN batch_no END) AS batch_no,
  count(DISTINCT CASE WHEN attempt_kind = 'row' THEN attempt_id END) AS row_attempts,
  arg_max(CASE WHEN attempt_kind = 'row' THEN status_code END, CASE WHEN attempt_kind = 'row' THEN (attempted_at, attempt_id) END) AS last_status
  FROM l GROUP BY run_id, id)
SELECT run_id, id, CAST(batch_no AS INT) AS batch_no, CAST(row_attempts AS INT) AS row_attempts, CAST(last_status AS INT) AS last_status FROM g WHERE okn = 0 AND batch_no IS NOT NULL
