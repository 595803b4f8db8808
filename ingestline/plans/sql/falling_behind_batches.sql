-- Records processed more slowly than their input arrived; NaN rates are left out.
SELECT DISTINCT id AS query_id, runId AS run_id, batchId AS batch_id,
       inputRowsPerSecond AS input_rate, processedRowsPerSecond AS processing_rate
FROM query_progress
WHERE NOT isnan(inputRowsPerSecond) AND NOT isnan(processedRowsPerSecond)
  AND processedRowsPerSecond < inputRowsPerSecond
