-- Per query over all runs: batches, rows, lower-median trigger time, state peak, watermark drops.
WITH records AS (
  SELECT DISTINCT ON (runId, batchId) id, numInputRows,
         durationMs['triggerExecution'] AS trigger_ms,
         CASE WHEN len(stateOperators) > 0 THEN
           coalesce(list_sum(list_transform(stateOperators, lambda o: o.numRowsTotal)), 0) END AS state_rows,
         CASE WHEN len(stateOperators) > 0 THEN
           coalesce(list_sum(list_transform(stateOperators, lambda o: o.numRowsDroppedByWatermark)), 0) END
           AS dropped
  FROM query_progress
)
SELECT id AS query_id, count(*) AS batches, CAST(sum(numInputRows) AS BIGINT) AS input_rows,
       CAST(quantile_disc(trigger_ms, 0.5) AS BIGINT) AS median_trigger_ms,
       CAST(max(state_rows) AS BIGINT) AS peak_state_rows,
       CAST(sum(dropped) AS BIGINT) AS dropped_by_watermark
FROM records
GROUP BY ALL
