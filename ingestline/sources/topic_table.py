"""Kafka-export tables: topic records stored in the Kafka source's own schema.

An export (or a mirror written by a sink connector) has the columns ``key,
value, topic, partition, offset, timestamp, timestampType``.  These helpers read
it the way the Kafka source would: subscribe to one topic, start at a chosen
position, and tolerate partitions whose first offsets were removed.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)


class DataLossError(RuntimeError):
    """Requested offsets are no longer retained and data loss is not tolerated."""


def read_records(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RECORD_SCHEMA).parquet(path)


def stream_parquet(spark: SparkSession, path: str, schema: T.StructType,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table, one file or a folder of them, as a file stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    # Spark takes a plain path for a folder; a pattern may also name a file.
    parent, slash, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{slash}{{{name}}}")


def stream_records(spark: SparkSession, path: str, max_files_per_trigger: int | None = None
                   ) -> DataFrame:
    """The export (a folder, or one file) as a file stream; new files are new records."""
    return stream_parquet(spark, path, RECORD_SCHEMA, max_files_per_trigger)


def _partition_bounds(records: DataFrame) -> DataFrame:
    """First and last retained offset of each partition (one row per partition)."""
    return records.groupBy("partition").agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset")
    )


def subscribe(records: DataFrame, topic: str = "events", starting_offsets: str = "earliest",
              fail_on_data_loss: bool = False, retained: DataFrame | None = None) -> DataFrame:
    """Records of one topic from the starting position onward.

    ``starting_offsets`` is ``earliest``, ``latest`` (nothing of a fixed table)
    or Kafka's JSON form ``{"topic": {"partition": offset}}`` where -2 means
    earliest and -1 latest.  A requested offset below a partition's first
    retained offset starts at that first offset, or raises ``DataLossError``
    when ``fail_on_data_loss`` is set.  Topic names match exactly.

    ``records`` may be a stream; then ``retained`` is the same table read as a batch,
    from which the retained offsets are taken.
    """
    rows = records.filter(F.col("topic") == F.lit(topic))
    if starting_offsets == "earliest":
        return rows
    if starting_offsets == "latest":
        return rows.filter(F.lit(False))
    wanted = json.loads(starting_offsets).get(topic, {})
    if not wanted:
        return rows
    spark = records.sparkSession
    # One row per requested partition: a bounded, caller-given list.
    req = spark.createDataFrame(
        [(int(p), int(o)) for p, o in wanted.items()], "partition int, requested long"
    )
    kept = rows if retained is None else retained.filter(F.col("topic") == F.lit(topic))
    bounds = _partition_bounds(kept).join(F.broadcast(req), "partition", "left")
    start = (
        F.when(F.col("requested").isNull() | (F.col("requested") == -2), F.col("first_offset"))
        .when(F.col("requested") == -1, F.col("last_offset") + 1)
        .when(F.col("requested") < F.col("first_offset"), F.col("first_offset"))
        .otherwise(F.col("requested"))
    )
    if fail_on_data_loss:
        lost = bounds.filter(
            (F.col("requested") >= 0) & (F.col("requested") < F.col("first_offset"))
        ).limit(1).collect()
        if lost:
            raise DataLossError(
                f"offsets of {topic}-{lost[0]['partition']} below {lost[0]['first_offset']} "
                "were removed"
            )
    starts = bounds.select("partition", start.alias("start_offset"))
    return rows.join(F.broadcast(starts), "partition").filter(
        F.col("offset") >= F.col("start_offset")
    ).drop("start_offset")
