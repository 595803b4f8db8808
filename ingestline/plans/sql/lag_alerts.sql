-- Records whose consumer lag rose since the previous record of the same query.
WITH records AS (
  SELECT DISTINCT id AS query_id, runId AS run_id, batchId AS batch_id, "timestamp",
         coalesce(TRY_CAST(sources[1].metrics['avgOffsetsBehindLatest'] AS DOUBLE), 0.0) AS lag
  FROM query_progress
), ordered AS (
  SELECT *, lag(lag) OVER (PARTITION BY query_id ORDER BY batch_id, "timestamp", run_id) AS prev
  FROM records
)
SELECT query_id, run_id, batch_id, lag - prev AS change, lag
FROM ordered
WHERE prev IS NOT NULL AND lag - prev > 0
