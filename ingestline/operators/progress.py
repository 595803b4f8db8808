"""Reports over streaming-query progress records.

A progress record is what a query listener receives per micro-batch (id,
runId, batchId, rates, durations, state operators, sources).  Logged records can
repeat; records equal in ``id``, ``runId`` and ``batchId`` are copies, so they
are dropped to one before any count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ingestline.functions.times import iso_instant

#: Records of one query that a task sorts at most, restarts aside.
BATCHES_PER_RANGE = 100_000


def distinct_records(progress: DataFrame) -> DataFrame:
    """One row per (query, run, batch): logged copies collapse."""
    return progress.dropDuplicates(["id", "runId", "batchId"])


def consumer_lag() -> Column:
    """First source's ``avgOffsetsBehindLatest`` as a double; 0 when absent."""
    first = F.try_element_at(F.col("sources"), F.lit(1))
    text = F.try_element_at(first.getField("metrics"), F.lit("avgOffsetsBehindLatest"))
    return F.coalesce(text.try_cast("double"), F.lit(0.0))


def trigger_ms() -> Column:
    return F.try_element_at(F.col("durationMs"), F.lit("triggerExecution")).cast("long")


def progress_metrics(progress: DataFrame) -> DataFrame:
    """Throughput table, one row per input row: rates to one decimal, duration, lag."""
    return progress.select(
        F.col("id").alias("query_id"),
        F.col("runId").alias("run_id"),
        F.col("batchId").alias("batch_id"),
        F.col("numInputRows").alias("input_rows"),
        F.round("inputRowsPerSecond", 1).alias("input_rate"),
        F.round("processedRowsPerSecond", 1).alias("processing_rate"),
        trigger_ms().alias("trigger_ms"),
        consumer_lag().alias("lag"),
    )


def lag_trend(progress: DataFrame, batches_per_range: int = BATCHES_PER_RANGE) -> DataFrame:
    """Per query, lag change from the previous record, labelled by direction.

    Records are ordered by batch id, batch start time and run id inside each
    query; queries never compare with one another.  The first record of a
    query is the baseline with change 0.  A long history is cut into ranges of
    batch ids that are sorted apart; each range takes the last lag before it
    from a table with one row per range.
    """
    recs = distinct_records(progress).select(
        F.col("id").alias("query_id"),
        F.col("runId").alias("run_id"),
        F.col("batchId").alias("batch_id"),
        "timestamp",
        iso_instant("timestamp").alias("_started"),
        consumer_lag().alias("lag"),
        F.floor(F.col("batchId") / batches_per_range).alias("_range"),
    )
    order = ["batch_id", "_started", "timestamp", "run_id"]
    inside = F.lag("lag").over(Window.partitionBy("query_id", "_range").orderBy(*order))
    ends = recs.groupBy("query_id", "_range").agg(F.max_by("lag", F.struct(*order)).alias("_last"))
    before = F.lag("_last").over(Window.partitionBy("query_id").orderBy("_range"))
    borders = ends.select("query_id", "_range", before.alias("_before"))
    prev = F.coalesce("_inside", "_before")
    out = recs.withColumn("_inside", inside).join(borders, ["query_id", "_range"]).withColumn(
        "change", F.coalesce(F.col("lag") - prev, F.lit(0.0)))
    trend = (
        F.when(prev.isNull(), F.lit("baseline"))
        .when(F.col("change") > 0, F.lit("increasing"))
        .when(F.col("change") < 0, F.lit("decreasing"))
        .otherwise(F.lit("flat"))
    )
    return out.select("query_id", "run_id", "batch_id", "timestamp", "lag", "change",
                      trend.alias("trend"))


def lag_alerts(progress: DataFrame) -> DataFrame:
    """Records whose lag rose since the previous record of the same query."""
    return lag_trend(progress).filter(F.col("change") > 0).select(
        "query_id", "run_id", "batch_id", "change", "lag"
    )


def progress_run_summary(progress: DataFrame) -> DataFrame:
    """Per query and run: batch range, batches, input rows, first and last batch start."""
    started = iso_instant("timestamp")
    return distinct_records(progress).groupBy(
        F.col("id").alias("query_id"), F.col("runId").alias("run_id")
    ).agg(
        F.min("batchId").alias("first_batch_id"),
        F.max("batchId").alias("last_batch_id"),
        F.count(F.lit(1)).alias("batches"),
        F.sum("numInputRows").cast("long").alias("input_rows"),
        F.min(started).alias("started_at"),
        F.max(started).alias("last_at"),
    )


def _state_sum(field: str) -> Column:
    """Sum of a state-operator field in one record; null when it has no state operator."""
    total = F.aggregate(
        F.col("stateOperators"), F.lit(0).cast("long"),
        lambda acc, op: acc + F.coalesce(op.getField(field), F.lit(0)).cast("long"),
    )
    return F.when(F.size("stateOperators") > 0, total)


def streaming_run_stats(progress: DataFrame) -> DataFrame:
    """Per query over all runs: batches, rows, lower-median duration, state peak, drops."""
    recs = distinct_records(progress).select(
        "id", "numInputRows", trigger_ms().alias("trigger_ms"),
        _state_sum("numRowsTotal").alias("state_rows"),
        _state_sum("numRowsDroppedByWatermark").alias("dropped"),
    )
    # Lower median: the value at position ceil(n/2) of the n sorted durations.
    median = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY trigger_ms)")
    return recs.groupBy(F.col("id").alias("query_id")).agg(
        F.count(F.lit(1)).alias("batches"),
        F.sum("numInputRows").cast("long").alias("input_rows"),
        median.cast("long").alias("median_trigger_ms"),
        F.max("state_rows").alias("peak_state_rows"),
        F.sum("dropped").cast("long").alias("dropped_by_watermark"),
    )


def falling_behind_batches(progress: DataFrame) -> DataFrame:
    """Batches processed more slowly than their input arrived (NaN rates left out)."""
    i, p = F.col("inputRowsPerSecond"), F.col("processedRowsPerSecond")
    return distinct_records(progress).filter(
        ~F.isnan(i) & ~F.isnan(p) & i.isNotNull() & p.isNotNull() & (p < i)
    ).select(
        F.col("id").alias("query_id"),
        F.col("runId").alias("run_id"),
        F.col("batchId").alias("batch_id"),
        i.alias("input_rate"),
        p.alias("processing_rate"),
    )


def batch_duration_quantiles(progress: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of batch duration per query (bounded sketch)."""
    recs = distinct_records(progress).select("id", trigger_ms().alias("trigger_ms")).filter(
        F.col("trigger_ms").isNotNull()
    )
    q = F.percentile_approx("trigger_ms", [0.5, 0.9, 0.99], accuracy)
    return recs.groupBy(F.col("id").alias("query_id")).agg(q.alias("q")).select(
        "query_id",
        F.col("q")[0].cast("long").alias("p50_ms"),
        F.col("q")[1].cast("long").alias("p90_ms"),
        F.col("q")[2].cast("long").alias("p99_ms"),
    )
