"""Spread documents over shards of equal row counts that keep linked documents together.

Balanced label propagation: in each pass a linked document moves to the shard that holds most of
its neighbours, as long as that shard has room for linked documents.  A group that finds its shard full leaves it
for the next best, unless it is large itself.  Documents without links are indifferent and fill what is left.
Everything is a join or an aggregate on narrow rows; the driver sees one row per shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.window import Window

from ingestline.plans.workspace import shared_folder

SHARDS = 8
#: Propagation ends when no group gains by moving, or after this many passes.
PASSES = 10
BUCKET_ROWS = 20_000
#: A group is large, and may be cut, if it has more than this part of a shard's rows.
LARGE = 1 / 4


def _propagate(linked: DataFrame, shards: int, room: int) -> DataFrame:
    """Move rows (``row``, ``link``, ``large``, ``shard``) towards their links' shards until none gains."""
    full: list[int] = []
    for _ in range(PASSES):
        # A link's shards are compared by its rows there; a hash settles ties, so that links spread evenly.
        held = linked.groupBy("link", "large", "shard").agg(F.count("*").alias("rows")).withColumn(
            "weight", F.struct("rows", F.xxhash64("link", "shard").alias("tie")))
        closed, free = F.col("shard").isin(full), [s for s in range(shards) if s not in full]
        best = held.groupBy("link").agg(F.max(F.when(~closed, F.struct("weight", "shard"))).alias("best"), F.count("*").alias("parts"))
        # Where a small group is cut and has rows in a full shard, the others cannot join them, so they leave.
        leaves = closed & ~F.col("large") & (F.col("parts") > 1) & F.lit(bool(free))
        anywhere = F.element_at(F.array(*map(F.lit, free or [0])), (F.pmod(F.xxhash64("link"), F.lit(len(free) or 1)) + 1).cast("int"))
        moves = held.join(best, "link").where((F.col("best.weight") > F.col("weight")) | leaves).select(
            "link", "shard", F.coalesce("best.shard", anywhere).alias("to"), "rows")
        flow = (moves.select(F.col("to").alias("shard"), F.lit(0).alias("stay"), F.col("rows").alias("come"), F.lit(0).alias("go"))
                .unionByName(moves.select("shard", F.lit(0).alias("stay"), F.lit(0).alias("come"), F.col("rows").alias("go")))
                .unionByName(held.select("shard", F.col("rows").alias("stay"), F.lit(0).alias("come"), F.lit(0).alias("go")))
                .groupBy("shard").agg(F.sum("stay").alias("now"), F.sum("come").alias("come"), F.sum("go").alias("go")).collect())
        if not any(f["come"] for f in flow):
            break
        # The share of arrivals that each shard's quota admits.
        quota = {f["shard"]: min(1.0, max(0.0, room - f["now"]) / f["come"]) if f["come"] else 1.0 for f in flow}
        full = sorted({*full, *(shard for shard, share in quota.items() if share < 1.0)})
        share = F.element_at(F.create_map(*(F.lit(x) for pair in quota.items() for x in pair)), F.col("to"))
        one = F.when(F.col("large"), F.xxhash64("row", "link")).otherwise(F.xxhash64("link", "to"))
        admitted = F.pmod(one, F.lit(1_000_000)) < share * 1_000_000
        linked = linked.join(moves.drop("rows"), ["link", "shard"], "left").select(
            "row", "link", "large", F.when(F.col("to").isNotNull() & admitted, F.col("to")).otherwise(F.col("shard")).alias("shard")).checkpoint()
    return linked


def _numbered(rows: DataFrame, buckets: int) -> DataFrame:
    """Number the rows of each shard from 0, the ``loose`` ones last, without sorting a shard in one task."""
    rows = rows.withColumn("bucket", F.pmod(F.xxhash64("row"), F.lit(buckets)))
    keys = ["shard", "loose", "bucket"]
    before = Window.partitionBy("shard").orderBy("loose", "bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(*keys).count().withColumn("start", F.coalesce(F.sum("count").over(before), F.lit(0))).drop("count")
    number = F.row_number().over(Window.partitionBy(*keys).orderBy("row", "doc_id"))
    return rows.withColumn("number", number).join(starts, keys).withColumn("number", F.col("start") + F.col("number") - 1)


def _by_shard(values: list[int]) -> Column:
    return F.element_at(F.array(*(F.lit(v).cast("long") for v in values)), F.col("shard") + 1)


def assign_shards(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", shards: int = SHARDS) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``size``, ``text_crc32``, ``shard``, ``slot``.

    Row counts of any two shards differ by one at most, and ``slot`` numbers a shard's rows from 0 without gaps.
    Documents with equal texts are linked and share a shard where the counts allow it; a group larger than
    a shard fills whole shards.  ``size`` is the text's UTF-8 bytes plus one.  A null text counts as empty.
    Repeated rows and null ids are rows like any other.
    """
    shared_folder(docs.sparkSession)  # checkpoints need it
    value = F.coalesce(F.col(text), F.lit("")).cast("binary")
    rows = docs.select(F.col(doc_id).alias("doc_id"), (F.octet_length(value) + 1).cast("long").alias("size"), F.crc32(value).alias("text_crc32"),
                       F.xxhash64(value).alias("link"), F.xxhash64(F.col(doc_id), value).alias("row")).checkpoint()
    total = rows.count()
    room = -(-total // shards)
    linked = rows.groupBy("link").count().where("count > 1").select("link", (F.col("count") > LARGE * room).alias("large"))
    start = F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int").alias("shard")
    members = rows.join(linked, "link").select("row", "link", "large", start).distinct()
    placed = _propagate(members, shards, room).select("row", F.col("shard").alias("chosen"), F.col("large").cast("int").alias("loose"))
    # What a shard has too much is taken from rows without links first, then from large groups.
    rows = (rows.join(placed, "row", "left").withColumn("loose", F.coalesce("loose", F.lit(2)))
            .withColumn("shard", F.coalesce("chosen", start)).drop("chosen", "link"))

    numbered = _numbered(rows, total // BUCKET_ROWS + 1).checkpoint()
    held = {r["shard"]: r["count"] for r in numbered.groupBy("shard").count().collect()}
    have = [held.get(s, 0) for s in range(shards)]
    want = [total // shards + (s < total % shards) for s in range(shards)]
    # Rows beyond a shard's share, in one sequence, fill the gaps of the others.
    surplus, gaps, over, under = [], [], 0, 0
    for h, w in zip(have, want):
        surplus.append(over)
        gaps.append(under)
        over, under = over + max(0, h - w), under + max(0, w - h)
    extra = F.when(F.col("number") >= _by_shard(want), _by_shard(surplus) + F.col("number") - _by_shard(want))
    shard, slot = F.col("shard"), F.col("number")
    for s in range(shards):
        if want[s] > have[s]:
            here = F.col("extra").between(gaps[s], gaps[s] + want[s] - have[s] - 1)
            shard, slot = F.when(here, F.lit(s)).otherwise(shard), F.when(here, F.col("extra") - gaps[s] + have[s]).otherwise(slot)
    return numbered.withColumn("extra", extra).select("doc_id", "size", "text_crc32", shard.alias("shard"), slot.cast("long").alias("slot"))
