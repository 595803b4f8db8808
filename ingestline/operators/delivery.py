"""What each sink of an earlier run really read, worked out from its offset commits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from ingestline.operators.resume import SINKS

PARTITION = ["topic", "partition"]
#: Records and commits meet by blocks of this many offsets, so one busy partition spreads over many tasks.
BLOCK_OFFSETS = 100_000


def delivery_audit(records: DataFrame, commits: DataFrame, sinks: Sequence[str] = SINKS, block_offsets: int = BLOCK_OFFSETS) -> DataFrame:
    """Per sink, topic and partition: records read once, read again, skipped, and not read yet.

    A commit read the records from the end of the sink's previous commit (at first: from the partition's first record) up to its
    own end, as far as they had arrived by then.  One that ends no higher than the previous one read nothing, and the next
    goes on from there: after a reset, records are read again or skipped.
    """
    bounds = records.groupBy(*PARTITION).agg(F.min("offset").alias("first"), F.max("offset").alias("last"), F.count("*").alias("records"))
    order = Window.partitionBy("sink", *PARTITION).orderBy("committed_at", "end_offset")
    ranges = commits.join(bounds, PARTITION).select(
        "sink", *PARTITION, "committed_at", F.coalesce(F.lag("end_offset").over(order), "first").alias("start"), F.col("end_offset").alias("end"), "first", "last",
        F.last("end_offset").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("reached"))

    # Within the offsets that exist; a stale commit may end far beyond them.
    start, end = F.greatest("start", "first"), F.least(F.col("end"), F.col("last") + 1)
    blocks = ranges.where(start < end).withColumn("block", F.explode(F.sequence(F.floor(start / block_offsets), F.floor((end - 1) / block_offsets))))
    placed = records.select(*PARTITION, "offset", "timestamp", F.floor(F.col("offset") / block_offsets).alias("block"))
    reads = (placed.join(blocks, [*PARTITION, "block"]).where("offset >= start and offset < end and timestamp <= committed_at")
             .groupBy("sink", *PARTITION, "offset").agg(F.count("*").alias("times"), F.first("reached").alias("reached")))
    read = reads.groupBy("sink", *PARTITION).agg(
        F.count(F.when(F.col("times") == 1, 1)).alias("once"), F.count(F.when(F.col("times") > 1, 1)).alias("again"),
        F.count(F.when(F.col("offset") < F.col("reached"), 1)).alias("read_below"))

    reached = ranges.groupBy("sink", *PARTITION).agg(F.first("reached").alias("reached"))
    ends = reached.groupBy(*PARTITION).agg(F.map_from_entries(F.collect_list(F.struct("sink", "reached"))).alias("ends"))
    passed = placed.join(F.broadcast(ends), PARTITION).groupBy(*PARTITION).agg(  # a row for each partition
        *(F.count(F.when(F.col("offset") < F.try_element_at("ends", F.lit(sink)), 1)).alias(sink) for sink in sinks))
    passed = passed.unpivot(PARTITION, list(sinks), "sink", "below")

    grid = bounds.select(F.explode(F.array(*map(F.lit, sinks))).alias("sink"), *PARTITION, "records")
    keys = ["sink", *PARTITION]
    counts = grid.join(read, keys, "left").join(passed, keys, "left").fillna(0)
    skipped = F.col("below") - F.col("read_below")
    return counts.select(*keys, F.col("once").alias("read_once"), F.col("again").alias("read_again"), skipped.alias("skipped"),
                         (F.col("records") - F.col("once") - F.col("again") - skipped).alias("unread"))
