"""Append-mode JSON-lines sinks, each with a checkpoint of its own.

Spark's file sink commits each micro-batch's files in a ``_spark_metadata``
log, and the checkpoint records which offsets were committed, so a restart
neither skips nor repeats a record.  Null fields are left out of the JSON and
timestamps are written with millisecond precision.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def apply_trigger(writer, trigger: Mapping | None):
    """``trigger`` is e.g. ``{"availableNow": True}`` or ``{"processingTime": "10 seconds"}``."""
    return writer.trigger(**dict(trigger)) if trigger else writer


def start_file_sink(frame: DataFrame, path: str, checkpoint: str, fmt: str = "json",
                    trigger: Mapping | None = None, name: str | None = None,
                    output_mode: str = "append", files_per_batch: int | None = None,
                    partition_by: tuple[str, ...] = ()) -> StreamingQuery:
    """Start one append-mode file sink; ``files_per_batch`` bounds files per micro-batch."""
    if files_per_batch:
        frame = frame.repartition(int(files_per_batch))
    writer = (
        frame.writeStream.format(fmt)
        .outputMode(output_mode)
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    return apply_trigger(writer, trigger).start()
