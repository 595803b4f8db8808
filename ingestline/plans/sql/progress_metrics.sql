-- One throughput row per progress record: rates to one decimal, trigger duration, consumer lag.
SELECT id AS query_id, runId AS run_id, batchId AS batch_id, numInputRows AS input_rows,
       round(inputRowsPerSecond, 1) AS input_rate,
       round(processedRowsPerSecond, 1) AS processing_rate,
       durationMs['triggerExecution'] AS trigger_ms,
       coalesce(TRY_CAST(sources[1].metrics['avgOffsetsBehindLatest'] AS DOUBLE), 0.0) AS lag
FROM query_progress
