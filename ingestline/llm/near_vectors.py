"""Near-duplicate vectors by an epsilon grid order join.

Unit vectors are turned onto their principal axes, and the space is cut into cells as wide as the largest
distance a linked pair can have.  Sorted by cell, vectors become one long sequence.  The join starts with the
whole sequence against itself and splits intervals for as long as their bounding boxes are near enough to hold
a link; first over blocks, as joins of small tables, then inside each pair of blocks that is left.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from ingestline.llm.components import connected_components
from ingestline.plans.workspace import run_folder

SIMILARITY = 0.98
#: The principal axes only decide the order of the sort, never a link, so a sample is enough to find them.
AXES_SAMPLE = 10_000
GRID_AXES = 12
BLOCK_BITS = 13
LEAF = 256
#: Of the intervals above a partition, each holds 32 of the level below.
FAN_BITS = 5
ROUNDING = 1e-9


def unit_vectors(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """The usable vectors scaled to length one, in double precision, and the rows they come from."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    rows = np.flatnonzero(pc.fill_null(pc.equal(pc.list_value_length(vectors), dimensions), False).to_numpy(zero_copy_only=False))
    flat = vectors.take(pa.array(rows)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, dimensions)
    largest = np.abs(flat).max(1, initial=0)
    fine = np.isfinite(largest) & (largest > 0)
    flat, rows = flat[fine] / largest[fine, None], rows[fine]
    return flat / np.sqrt((flat * flat).sum(1))[:, None], rows


def link_rows(units: np.ndarray, copies: np.ndarray, labels: np.ndarray, split: int, axes: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """For each row, how many vectors it links to, and the first row of those that links lead to.

    Rows up to ``split`` are one interval and the rest another, and only links between the two count.  If ``split``
    is the number of rows there is one interval, joined with itself.
    """
    reach = np.sqrt(2 - 2 * similarity) + ROUNDING
    spread = np.column_stack([labels * 4.0, units @ axes])  # different labels are out of reach
    starts = [*range(0, split, LEAF), *range(split, len(units), LEAF), len(units)]
    low = np.array([spread[a:b].min(0) for a, b in zip(starts, starts[1:])])
    high = np.array([spread[a:b].max(0) for a, b in zip(starts, starts[1:])])
    links, root = np.zeros(len(units), np.int64), np.arange(len(units))

    def compare(i: int, j: int) -> None:
        a, b = slice(starts[i], starts[i + 1]), slice(starts[j], starts[j + 1])
        cosine = units[a] @ units[b].T
        linked = (cosine >= similarity) & (labels[a, None] == labels[None, b])
        if i == j:
            np.fill_diagonal(linked, False)
        if not linked.any():
            return
        links[a] += linked @ copies[b]
        if i != j:
            links[b] += copies[a] @ linked
        one, two = np.nonzero(linked)
        for x, y in np.unique(np.column_stack([root[a][one], root[b][two]]), axis=0).tolist():
            x, y = root[x], root[y]
            if x != y:
                root[root == max(x, y)] = min(x, y)

    leaves = len(starts) - 1
    middle = -(-split // LEAF)
    todo = [((0, leaves), (0, leaves))] if middle == leaves else [((0, middle), (middle, leaves))]
    while todo:
        one, two = todo.pop()
        apart = np.maximum(low[slice(*one)].min(0) - high[slice(*two)].max(0), low[slice(*two)].min(0) - high[slice(*one)].max(0))
        if (np.maximum(apart, 0) ** 2).sum() > reach * reach:
            continue
        sizes = one[1] - one[0], two[1] - two[0]
        if sizes == (1, 1):
            compare(one[0], two[0])
            continue
        cut = [((a, (a + b) // 2), ((a + b) // 2, b)) if b - a > 1 else ((a, b),) for a, b in (one, two)]
        todo += [(x, y) for x in cut[0] for y in cut[1] if one != two or x <= y]
    return links, root


def _near(one: str, two: str, reach: float) -> Column:
    """Whether the bounding boxes of two intervals are near enough to hold a link."""
    gaps = F.zip_with(
        F.zip_with(f"{one}.low", f"{two}.high", lambda x, y: x - y), F.zip_with(f"{two}.low", f"{one}.high", lambda x, y: x - y),
        lambda x, y: F.greatest(x, y, F.lit(0.0)))
    labels = (F.col(f"{one}.first_label") <= F.col(f"{two}.last_label")) & (F.col(f"{two}.first_label") <= F.col(f"{one}.last_label"))
    return labels & (F.aggregate(gaps, F.lit(0.0), lambda total, x: total + x * x) <= reach * reach)


def _merge(boxes: DataFrame, node: Column) -> DataFrame:
    """One box around the boxes that share a node: those of one partition's blocks, or of 32 intervals."""

    def around(name: str, pick) -> Column:
        parts = F.collect_list(name)
        return F.transform(F.sequence(F.lit(1), F.size(F.first(name))), lambda i: pick(F.transform(parts, lambda part: F.element_at(part, i)))).alias(name)

    return boxes.groupBy(node.alias("node")).agg(
        F.min("first_label").alias("first_label"), F.max("last_label").alias("last_label"), around("low", F.array_min), around("high", F.array_max))


def near_intervals(boxes: DataFrame, reach: float, partition_bits: int) -> DataFrame:
    """``one``, ``two``: the pairs of blocks, each once and also with itself, that may hold links.

    ``boxes`` has a row per block: ``node``, its number, ``first_label``, ``last_label``, and arrays ``low`` and ``high``.
    Blocks are numbered by partition, and within it by their last ``partition_bits`` bits.
    """
    largest = boxes.agg(F.max("node")).first()[0] or 0
    levels, steps, reached = [boxes], [], 0
    while not steps or largest >> reached:
        steps.append(FAN_BITS if steps else partition_bits)
        reached += steps[-1]
        levels.append(_merge(levels[-1], F.shiftright("node", steps[-1])))
    pairs = boxes.sparkSession.createDataFrame([(0, 0)], "one long, two long")
    for level, step in zip(reversed(levels[:-1]), reversed(steps)):
        parts = level.select(F.shiftright("node", step).alias("above"), F.struct("*").alias("box"))
        pairs = (pairs.join(parts.select(F.col("above").alias("one"), F.col("box").alias("a")), "one")
                 .join(parts.select(F.col("above").alias("two"), F.col("box").alias("b")), "two")
                 .where(F.expr("a.node <= b.node") & _near("a", "b", reach))
                 .select(F.col("a.node").alias("one"), F.col("b.node").alias("two")))
    return pairs


def _principal_axes(vectors: pa.Table, dimensions: int) -> np.ndarray:
    """Directions in order of falling variance, as the columns of a rotation."""
    units = unit_vectors(vectors.column("vector"), dimensions)[0]
    units = units - units.mean(0) if len(units) else units
    return np.ascontiguousarray(np.linalg.eigh(units.T @ units)[1][:, ::-1])


def link_near_vectors(vectors: DataFrame, *, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label",
                      dimensions: int = 64, similarity: float = SIMILARITY, block_bits: int = BLOCK_BITS) -> DataFrame:
    """One row per row of ``vectors``: ``vec_id``, ``n_links``, ``component_id``, ``kept``.

    Two rows are linked if their labels are equal and their cosine is ``similarity`` or more.  ``n_links`` counts the
    other rows that a row is linked to, repeated rows each; ``component_id`` is the smallest id that links lead to, its own
    included, and ``kept`` tells whether that is the row's own.  A null label, and a vector that is null, all zero, of another
    length than ``dimensions`` or holds a null or a component that is not finite, link with nothing.  A null id is never the smallest.
    Every link is counted, so n vectors that are all near each other take n * n / 2 comparisons, spread over pairs of blocks.
    """
    spark = vectors.sparkSession
    folder = run_folder(spark, "near-vectors")
    reach = float(np.sqrt(2 - 2 * similarity) + ROUNDING)
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    usable = rows.where("label is not null and vector is not null")
    axes = _principal_axes(usable.orderBy(F.xxhash64("vec_id", "vector")).limit(AXES_SAMPLE).select("vector").toArrow(), dimensions)

    def mark(batch: pa.Array) -> pa.Array:
        units, at = unit_vectors(batch, dimensions)
        cells = np.floor(units @ axes[:, :GRID_AXES] / reach).astype(np.int32)
        found: list[dict | None] = [None] * len(batch)
        for row, unit, cell in zip(at.tolist(), units, cells.tolist()):
            found[row] = {"digest": hashlib.blake2b((unit + 0.0).tobytes(), digest_size=16).digest(), "cells": cell}
        return pa.array(found, pa.struct([("digest", pa.binary()), ("cells", pa.list_(pa.int32()))]))

    marked = rows.select("*", F.arrow_udf(mark, "digest binary, cells array<int>")("vector").alias("mark")).select("vec_id", "label", "vector", "mark.*")
    # Equal vectors are one row from here on, with the number of its copies.
    classes = (marked.where("digest is not null and label is not null").groupBy("label", "digest")
               .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"), F.first("vector").alias("vector"), F.first("cells").alias("cells")))
    (classes.repartitionByRange("label", "cells").sortWithinPartitions("label", "cells").drop("cells")
     .withColumn("node", F.monotonically_increasing_id()).write.parquet(f"{folder}/sequence"))
    sequence = spark.read.parquet(f"{folder}/sequence").withColumn("block", F.shiftright("node", block_bits))

    label_type = dict(rows.dtypes)["label"]

    def bound(batches):
        for batch in batches:
            spread = unit_vectors(batch.column("vector"), dimensions)[0] @ axes
            numbers = batch.column("block").to_numpy()
            starts = np.flatnonzero(np.diff(numbers, prepend=-1))
            names = [batch.column("label").slice(a, b - a) for a, b in zip(starts, [*starts[1:], len(numbers)])]
            yield pa.RecordBatch.from_pydict({
                "node": pa.array(numbers[starts]), "first_label": pa.array([n[0].as_py() for n in names], names[0].type), "last_label": pa.array([n[-1].as_py() for n in names], names[0].type),
                "low": pa.array(np.minimum.reduceat(spread, starts).tolist(), pa.list_(pa.float64())), "high": pa.array(np.maximum.reduceat(spread, starts).tolist(), pa.list_(pa.float64()))})

    parts = sequence.select("block", "label", "vector").mapInArrow(
        bound, f"node long, first_label {label_type}, last_label {label_type}, low array<double>, high array<double>")
    _merge(parts, F.col("node")).write.parquet(f"{folder}/boxes")
    pairs = near_intervals(spark.read.parquet(f"{folder}/boxes"), reach, 33 - block_bits)

    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by("node")
        nodes, blocks = table.column("node").to_numpy(), table.column("block").to_numpy()
        labels = table.column("label").combine_chunks().dictionary_encode().indices.to_numpy()
        split = int(np.searchsorted(blocks, blocks[0], "right"))
        links, root = link_rows(unit_vectors(table.column("vector"), dimensions)[0], table.column("copies").to_numpy(), labels, split, axes, similarity)
        linked = links > 0
        return pa.table({"node": nodes[linked], "links": links[linked], "root": nodes[root[linked]]})

    both = pairs.select("one", "two", F.explode(F.array_distinct(F.array("one", "two"))).alias("block"))
    (sequence.join(both, "block").select("one", "two", "block", "node", "label", "copies", "vector").groupBy("one", "two")
     .applyInArrow(link, "node long, links long, root long").write.parquet(f"{folder}/links"))
    links = spark.read.parquet(f"{folder}/links")

    roots = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    named = (sequence.select("node", "label", "digest", "first_id", "copies").join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
             .join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")))
    smallest = named.where("links is not null").groupBy("root").agg(F.min("first_id").alias("least_id"))
    named = named.join(smallest, "root", "left").select(
        "label", "digest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("least_id", "first_id").alias("component_id"))
    found = marked.select("vec_id", "label", "digest").join(named, ["label", "digest"], "left")
    return found.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
