"""Lag trends over a history that is cut into ranges; the progress records are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ingestline.operators.progress import lag_trend

LAGS = [5, 5, 9, 2, 2, 2, 8, 0, 1, 1, 4]


def _progress(spark):
    rows = [(q, "run-1", i, f"2026-01-01T00:00:{i:02d}.000Z", str(lag + q.count("b"))) for q in ("a", "b") for i, lag in enumerate(LAGS) if i not in (3, 4)]
    rows += [("a", "run-2", 6, "2026-01-01T00:00:30.000Z", "3.5"), rows[0]]
    table = spark.createDataFrame(rows, "id string, runId string, batchId long, timestamp string, behind string")
    return table.withColumn("sources", F.array(F.struct(F.create_map(F.lit("avgOffsetsBehindLatest"), "behind").alias("metrics")))).drop("behind")


@pytest.mark.parametrize("batches_per_range", [1, 2, 4, 1000])
def test_trend_is_the_same_however_the_history_is_cut(spark, batches_per_range):
    got = {(r.query_id, r.run_id, r.batch_id): (r.lag, r.change, r.trend) for r in lag_trend(_progress(spark), batches_per_range).collect()}
    assert len(got) == 19
    assert got["a", "run-1", 0] == (5.0, 0.0, "baseline") and got["b", "run-1", 0] == (6.0, 0.0, "baseline")
    assert got["a", "run-1", 1] == (5.0, 0.0, "flat") and got["a", "run-1", 2] == (9.0, 4.0, "increasing")
    assert got["a", "run-1", 5] == (2.0, -7.0, "decreasing")
    assert got["a", "run-2", 6] == (3.5, -4.5, "decreasing") and got["a", "run-1", 7] == (0.0, -3.5, "decreasing")
    assert got["b", "run-1", 7] == (1.0, -8.0, "decreasing")
