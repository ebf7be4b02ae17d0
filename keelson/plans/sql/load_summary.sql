WITH l AS (SELECT DISTINCT * FROM load_attempts),
s AS (SELECT run_id, count(DISTINCT id) AS a, count(DISTINCT CASE WHEN coalesce(status_code IN (200, 201, 204), false) THEN id END) AS ld, count(DISTINCT batch_no) AS b,
  count(DISTINCT CASE WHEN attempt_kind = 'batch' AND NOT coalesce(status_code IN (200, 201, 204), false) THEN batch_no END) AS bf FROM l GROUP BY run_id)
SELECT run_id, CAST(a AS BIGINT) AS rows_attempted, CAST(ld AS BIGINT) AS rows_loaded, CAST(a - ld AS BIGINT) AS rows_failed, CAST(b AS BIGINT) AS batches,
  CAST(bf AS BIGINT) AS batches_failed, CASE WHEN a > 0 THEN 100.0 * ld / a END AS success_pct FROM s
