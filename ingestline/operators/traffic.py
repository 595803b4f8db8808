"""Arrival-rate and partition-load reports over raw topic records."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ingestline.functions.payload import payload_bytes
from ingestline.functions.times import minute_floor


def arrival_throughput(records: DataFrame) -> DataFrame:
    """Records and payload bytes per topic and arrival minute (tombstones count 0 bytes)."""
    return records.groupBy("topic", minute_floor("timestamp").alias("arrival_minute")).agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(payload_bytes("value")).cast("long").alias("payload_bytes"),
    )


def partition_load(records: DataFrame) -> DataFrame:
    """Records, keyless records, bytes and offset range per topic partition.

    A hot producer key sends its records to one partition; comparing rows here
    exposes that skew.  The aggregate combines map-side, so the hot partition
    costs one partial row per task, not a hot reducer.
    """
    return records.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("key").isNull(), F.lit(1))).alias("keyless_records"),
        F.sum(payload_bytes("value")).cast("long").alias("payload_bytes"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
    )
