"""The trie of conversation prefixes, measured along an Euler tour.

Conversations that open with the same turns share the nodes of those turns.  An enter and an exit arc for each
node, each linked to the next, make one tour of the whole trie.  Ranking that list gives every arc its position,
and then what a subtree holds is the difference of two running totals, at its exit and at its entry: no walk down
the trie, whose depth and fan-out may be anything.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.window import Window

from ingestline.llm.tour import LAST_LINKS, rank_list, running_totals
from ingestline.plans.workspace import run_folder

PART_TURNS = 4096
PART_ARCS = 1 << 17
PART_IDS = 1024


def number_turns(turns: DataFrame, *, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """``conv_id``, ``position``, ``role``, ``text``: each conversation's turns in order, from 1.

    A null turn comes first; equal ones follow each other by role and text.  A null role or text is empty.  Rows without
    a conversation id belong to no conversation and are left out.
    """
    rows = turns.where(F.col(conv_id).isNotNull()).select(
        F.col(conv_id).alias("conv_id"), F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    part = F.coalesce(F.floor(F.col("turn") / PART_TURNS), F.lit(-(1 << 63)))
    order = [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    return running_totals(rows, ["conv_id"], part, order, {"position": F.lit(1)}).drop("turn")


def _ends(last: DataFrame) -> DataFrame:
    """``key``, ``ends_sha256``: the digest of the ids, in order and joined by commas, of the conversations that end at each node."""
    parts = (last.groupBy("key", F.floor(F.col("conv_id") / PART_IDS).alias("part"))
             .agg(F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ids")))

    def digest(batches):
        key = state = None
        for batch in batches:
            done = []
            for new, ids in zip(batch.column("key").to_pylist(), batch.column("ids").to_pylist()):
                if new == key:
                    state.update(b"," + ids.encode())
                    continue
                if state:
                    done.append((key, state.hexdigest()))
                key, state = new, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], batch.schema.field("key").type), pa.array([d for _, d in done], pa.string())], ["key", "ends_sha256"])
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([key], batch.schema.field("key").type), pa.array([state.hexdigest()])], ["key", "ends_sha256"])

    return parts.repartition("key").sortWithinPartitions("key", "part").mapInArrow(digest, f"key {dict(parts.dtypes)['key']}, ends_sha256 string")


def _tour(nodes: DataFrame) -> DataFrame:
    """``id``, ``next``: the arcs of the trie, each with the one that follows it.  An arc is its node and a step, 2 * depth in and one more out."""
    children = nodes.where("depth > 0").withColumn("part", F.floor(F.col("conv_id") / PART_TURNS))
    family = ["parent_conv_id", "depth"]
    # Children of one node follow each other by id; a large family is chained in parts.
    among = Window.partitionBy(*family).orderBy("part")
    parts = children.groupBy(*family, "part").agg(F.min("conv_id").alias("first")).select(
        *family, "part", "first", F.lead("first").over(among).alias("following"), (F.row_number().over(among) == 1).alias("leads"))
    within = Window.partitionBy(*family, "part").orderBy("conv_id")
    chained = children.withColumn("sibling", F.lead("conv_id").over(within)).join(parts, [*family, "part"]).select(
        "conv_id", "depth", "parent_conv_id", F.coalesce("sibling", "following").alias("sibling"), (F.col("leads") & (F.col("conv_id") == F.col("first"))).alias("eldest"))

    def arc(node: str, step: str):
        return F.struct(F.col(node).alias("conv_id"), F.expr(step).alias("step"))

    out = F.when(F.col("sibling").isNotNull(), arc("sibling", "2 * depth")).otherwise(arc("parent_conv_id", "2 * depth - 1"))
    after = chained.select(arc("conv_id", "2 * depth + 1").alias("id"), out.alias("next"))
    down = chained.where("eldest").select(arc("parent_conv_id", "2 * depth - 2").alias("id"), arc("conv_id", "2 * depth").alias("next"))
    turn = nodes.where("n_children = 0").select(arc("conv_id", "2 * depth").alias("id"), arc("conv_id", "2 * depth + 1").alias("next"))
    end = nodes.where("depth = 0").select(arc("conv_id", "1L").alias("id"), F.lit(None).cast("struct<conv_id: long, step: long>").alias("next"))
    return after.union(down).union(turn).union(end)


def build_prefix_trie(turns: DataFrame, *, last_links: int = LAST_LINKS) -> DataFrame:
    """One row for each distinct sequence of first turns, the empty one included.

    ``turns`` has ``conv_id``, ``position`` (from 1, without gaps), ``role`` and ``text``; a conversation without turns has one
    row with a null position.  Ids are whole numbers.  Without rows there is no trie, not even a root.

    A node is named by ``conv_id``, the smallest conversation that starts with its turns, and ``depth``, their number.
    ``parent_conv_id`` names the node one turn shorter (null at the root).  ``n_convs`` counts the conversations that start so,
    ``n_children`` the next turns they have, ``n_leaves`` the childless nodes in the node's subtree, itself included.  ``saved_tokens``
    sums, over the subtree, the bytes of each node's last text times the conversations but one that share it: what keeping shared
    prefixes once saves.  ``ends_sha256`` is the digest of the conversations that end at the node.
    """
    spark = turns.sparkSession
    folder = run_folder(spark, "prefix-trie")
    # From here on a turn is its size and two hashes of its place, role and text.
    turn = [F.xxhash64(F.lit(seed), "position", "role", "text").alias(f"h{seed}") for seed in (1, 2)]
    turns.select("conv_id", "position", F.octet_length("text").cast("long").alias("bytes"), *turn).write.parquet(f"{folder}/turns")
    turns = spark.read.parquet(f"{folder}/turns")
    said = turns.where("position is not null")
    # Combined by exclusive or, the hashes of a conversation's first turns name their prefix in 128 bits.
    paths = running_totals(said, ["conv_id"], F.floor(F.col("position") / PART_TURNS), [F.col("position")], {"k1": F.col("h1"), "k2": F.col("h2")}, xor=True)
    deeper = paths.select(
        "conv_id", F.struct(F.col("position").cast("long").alias("depth"), "k1", "k2").alias("key"), "bytes",
        F.struct((F.col("position") - 1).cast("long").alias("depth"), F.col("k1").bitwiseXOR(F.col("h1")).alias("k1"), F.col("k2").bitwiseXOR(F.col("h2")).alias("k2")).alias("above"))
    none = F.lit(0).cast("long")
    root = turns.where("coalesce(position, 1) = 1").select(
        "conv_id", F.struct(none.alias("depth"), none.alias("k1"), none.alias("k2")).alias("key"), none.alias("bytes"), F.lit(None).cast("struct<depth: long, k1: long, k2: long>").alias("above"))
    deeper.union(root).write.parquet(f"{folder}/paths")
    paths = spark.read.parquet(f"{folder}/paths")

    shared = paths.groupBy("key").agg(F.min("conv_id").cast("long").alias("conv_id"), F.count("*").alias("n_convs"), F.min("above").alias("above"), F.min("bytes").alias("bytes"))
    last = paths.groupBy("conv_id").agg(F.max("key").alias("key"))
    shared.join(_ends(last), "key", "left").write.parquet(f"{folder}/shared")
    shared = spark.read.parquet(f"{folder}/shared")
    families = shared.groupBy("above").agg(F.count("*").alias("n_children")).select(F.col("above").alias("key"), "n_children")
    parents = shared.select(F.col("key").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    (shared.join(families, "key", "left").join(parents, "above", "left").select(
        "conv_id", "key.depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
     .write.parquet(f"{folder}/nodes"))
    nodes = spark.read.parquet(f"{folder}/nodes")

    places = rank_list(_tour(nodes), folder, last_links=last_links)
    arcs = places.select("id.conv_id", F.expr("id.step div 2").alias("depth"), (F.col("id.step") % 2 == 0).alias("enters"), "position").join(nodes, ["conv_id", "depth"])
    summed = running_totals(arcs, [], F.floor(F.col("position") / PART_ARCS), [F.col("position")], {
        "leaves": (F.col("enters") & (F.col("n_children") == 0)).cast("long"), "savings": F.when(F.col("enters"), F.col("saved")).otherwise(0)})
    inside = {name: F.max(name) - F.min(name) for name in ("leaves", "savings")}  # all after the entry, up to the exit
    same = ["parent_conv_id", "n_convs", "n_children", "saved", "ends_sha256"]
    return summed.groupBy("conv_id", "depth").agg(*(F.first(c).alias(c) for c in same), *(total.alias(name) for name, total in inside.items())).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", (F.col("leaves") + (F.col("n_children") == 0).cast("long")).alias("n_leaves"),
        (F.col("savings") + F.col("saved")).alias("saved_tokens"), "ends_sha256")
