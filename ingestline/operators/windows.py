"""Tumbling event-time windows and the windowed total, count and mean."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ingestline.settings import DEFAULT_CONTRACT, EventContract


def tumbling_window(events: DataFrame, duration: str | None = None,
                    contract: EventContract = DEFAULT_CONTRACT,
                    time_column: str = "event_timestamp") -> DataFrame:
    """Add ``window``: epoch-aligned, half-open [start, end) of the given duration."""
    d = duration or contract.window
    return events.filter(F.col(time_column).isNotNull()).withColumn(
        "window", F.window(time_column, d)
    )


def windowed_metrics(events: DataFrame, contract: EventContract = DEFAULT_CONTRACT,
                     time_column: str = "event_timestamp") -> DataFrame:
    """Total, count and mean of the measure per window and key.

    Runs as a partial (map-side) aggregate, one exchange on the group key, and
    a final aggregate.  The mean is ``total / count`` computed once from the
    exact integer total.  On a stream with a watermark the same plan becomes
    the stateful aggregate that emits each window once it closes.
    """
    grouped = events.groupBy(F.window(time_column, contract.window).alias("window"),
                             *contract.keys)
    agg = grouped.agg(
        F.sum(F.col(contract.measure).cast("long")).alias("total_value"),
        F.count(F.lit(1)).alias("event_count"),
    )
    return agg.select(
        "window",
        *contract.keys,
        "total_value",
        "event_count",
        (F.col("total_value") / F.col("event_count")).cast("double").alias("average_value"),
    )


def aggregation_rows(routed: DataFrame) -> DataFrame:
    """The rows the main aggregate consumes: valid and on time."""
    return routed.filter(F.col("route") == "on_time")
