"""The streaming window aggregate and its append-mode output.

Rows are aggregated per event-time window and key with a watermark of
``contract.watermark_delay_seconds``.  In append mode a window is emitted once,
when the watermark passes its end, and its state is then evicted.

Late rows are judged against the watermark computed after the previous
micro-batch (the batch's own watermark).  Spark's default for queries that may
chain stateful operators is the watermark of the batch before that, which
lets a row through one batch longer; the query is started with that option
off so each row is judged by the newest watermark known when it arrives.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from ingestline.operators.windows import windowed_metrics
from ingestline.settings import DEFAULT_CONTRACT, EventContract
from ingestline.sources.replay import qualified
from ingestline.streaming.sinks import start_file_sink

STATE_PARTITIONS = 4
#: A row whose event time equals its value in this column only raises the watermark to that time, and is not counted.
REACHED = "reached"
CHECKPOINT_WRITER = "spark.sql.streaming.checkpointFileManagerClass"
#: Spark's default writer starts several processes for each checkpoint file on a ``file:`` path; this one renames files within the JVM.
LOCAL_CHECKPOINT_WRITER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


@contextmanager
def aggregate_settings(spark: SparkSession, state_partitions: int, checkpoint: str) -> Iterator[None]:
    """Start a query inside this block to give it ``state_partitions`` and the newest watermark for late rows.

    A ``checkpoint`` on a ``file:`` path is written without starting processes, unless the session names a writer.

    A streaming query copies the session's SQL settings when it starts, so they
    are restored right after without affecting the running query.
    """
    wanted = {
        "spark.sql.streaming.statefulOperator.allowMultiple": "false",
        "spark.sql.shuffle.partitions": str(int(state_partitions)),
    }
    if qualified(spark, checkpoint).startswith("file:") and not spark.conf.get(CHECKPOINT_WRITER, None):
        wanted[CHECKPOINT_WRITER] = LOCAL_CHECKPOINT_WRITER
    previous = {name: spark.conf.get(name, None) for name in wanted}
    for name, value in wanted.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def stream_window_aggregate(rows: DataFrame, contract: EventContract = DEFAULT_CONTRACT,
                            time_column: str = "event_timestamp") -> DataFrame:
    """Watermarked window aggregate of aggregation rows (valid, on time)."""
    marked = rows.withWatermark(time_column, f"{int(contract.watermark_delay_seconds)} seconds")
    if REACHED in rows.columns:
        marked = marked.filter(~F.col(time_column).eqNullSafe(F.col(REACHED)))
    return windowed_metrics(marked, contract, time_column)


def start_aggregated_output(rows: DataFrame, path: str, checkpoint: str,
                            contract: EventContract = DEFAULT_CONTRACT,
                            trigger: Mapping | None = None, files_per_batch: int = 2,
                            name: str | None = "aggregated",
                            state_partitions: int = STATE_PARTITIONS) -> StreamingQuery:
    """Append closed windows as JSON lines, at most ``files_per_batch`` files per batch.

    Every micro-batch commits each state partition, so keep ``state_partitions``
    small unless the open windows hold many groups; a checkpoint keeps the number
    it was started with.  The file count is applied with a small shuffle after the
    stateful stage, so the state itself keeps all of its partitions.
    """
    agg = stream_window_aggregate(rows, contract)
    with aggregate_settings(rows.sparkSession, state_partitions, checkpoint):
        return start_file_sink(agg, path, checkpoint, "json", trigger, name,
                               files_per_batch=files_per_batch)


def read_open_windows(spark: SparkSession, checkpoint: str, contract: EventContract = DEFAULT_CONTRACT) -> DataFrame:
    """The windows that a stopped aggregate still holds, with their totals so far, read from its saved state.

    No output has them yet.  Reading changes nothing, so the query can go on from the same checkpoint.
    """
    state = spark.read.format("statestore").load(checkpoint)
    total, count = F.col("value.sum"), F.col("value.count")
    return state.select("key.window", *(f"key.{name}" for name in contract.keys), total.alias("total_value"), count.alias("event_count"),
                        (total / count).alias("average_value"))


def join_window_parts(parts: DataFrame, contract: EventContract = DEFAULT_CONTRACT) -> DataFrame:
    """Each window and key once, summed over the parts that several aggregates hold of it."""
    total, count = F.sum("total_value"), F.sum("event_count")
    return parts.groupBy("window", *contract.keys).agg(
        total.alias("total_value"), count.alias("event_count"), (total / count).alias("average_value"))
