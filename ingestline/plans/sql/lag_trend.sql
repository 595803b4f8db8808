-- Per query, lag change from the previous record (batch id, start time, run id order).
WITH records AS (
  SELECT DISTINCT id AS query_id, runId AS run_id, batchId AS batch_id, "timestamp",
         coalesce(TRY_CAST(sources[1].metrics['avgOffsetsBehindLatest'] AS DOUBLE), 0.0) AS lag
  FROM query_progress
), ordered AS (
  SELECT *, lag(lag) OVER (PARTITION BY query_id ORDER BY batch_id, "timestamp", run_id) AS prev
  FROM records
)
SELECT query_id, run_id, batch_id, "timestamp", lag,
       CASE WHEN prev IS NULL THEN 0.0 ELSE lag - prev END AS change,
       CASE WHEN prev IS NULL THEN 'baseline'
            WHEN lag - prev > 0 THEN 'increasing'
            WHEN lag - prev < 0 THEN 'decreasing'
            ELSE 'flat' END AS trend
FROM ordered
