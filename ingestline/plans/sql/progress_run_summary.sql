-- Per query and run: batch id range, batches, input rows, first and last batch start.
WITH records AS (
  SELECT DISTINCT id, runId, batchId, numInputRows, "timestamp" FROM query_progress
)
SELECT id AS query_id, runId AS run_id,
       min(batchId) AS first_batch_id, max(batchId) AS last_batch_id,
       count(*) AS batches, CAST(sum(numInputRows) AS BIGINT) AS input_rows,
       min(CAST("timestamp" AS TIMESTAMPTZ)) AS started_at,
       max(CAST("timestamp" AS TIMESTAMPTZ)) AS last_at
FROM records
GROUP BY ALL
