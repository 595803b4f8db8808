"""Centroid clustering with heap-ordered bounds.

Each block of vectors keeps one heap for each cluster.  A vector's key in the heap is the gap between its
distances to the second nearest and to its own centroid, plus the drift its cluster had accumulated when the
vector was measured.  While centroids move, only the drift grows; vectors at the top of a heap whose key it has
reached are popped and measured against all centroids again.  All others provably stay where they are.
"""

from __future__ import annotations

import math
import uuid
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ingestline.plans.workspace import run_folder

CLUSTERS = 40
ROUNDS = 5
SCALE = 256
BLOCK_BITS = 13
#: Components below this size keep every squared distance within a 64-bit integer.
LARGEST = 1 << 27
#: Rounding may make a gap look wider than it is; a vector within this margin is measured again.
MARGIN = 1e-12
HEAPS = "block long, cluster int, rows array<int>, keys array<double>, shift array<long>"


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distance of each point to each centroid, all whole numbers."""
    largest = max(np.abs(points).max(initial=0), np.abs(centroids).max(initial=0))
    kind = np.float64 if largest < 1 << 22 else np.int64  # sums below 2**53 are exact in either
    p, c = points.astype(kind), centroids.astype(kind)
    return ((p * p).sum(1)[:, None] - 2 * (p @ c.T) + (c * c).sum(1)).astype(np.int64)


def settle(points: np.ndarray, heaps: list[list], centroids: np.ndarray, drift: np.ndarray) -> np.ndarray:
    """Move the points whose gap has expired to their nearest centroid, and the others nowhere.

    Returns, for each cluster, what its members' sum and number gained.  Points that are in no heap yet come first.
    """
    expired, left = [], []
    if not any(heaps):
        expired = list(range(len(points)))
    for cluster, heap in enumerate(heaps):
        while heap and heap[0][0] <= drift[cluster]:
            expired.append(heappop(heap)[1])
            left.append(cluster)
    shift = np.zeros((len(centroids), points.shape[1] + 1), np.int64)
    if expired:
        moved = points[expired]
        far = squared_distances(moved, centroids)
        nearest = far.argmin(1)
        two = np.sqrt(np.partition(far, 1, axis=1)[:, :2]) if len(centroids) > 1 else np.array([[0, np.inf]])
        keys = two[:, 1] * (1 - MARGIN) - two[:, 0] * (1 + MARGIN) - 1e-6 + drift[nearest]
        for row, cluster, key in zip(expired, nearest.tolist(), keys.tolist()):
            heappush(heaps[cluster], (key, row))
        counted = np.column_stack([moved, np.ones(len(moved), np.int64)])
        np.add.at(shift, nearest, counted)
        if left:
            np.subtract.at(shift, left, counted)
    return shift


def _points(rows: pa.Table) -> tuple[np.ndarray, pa.Table]:
    rows = rows.sort_by("row")
    flat = rows.column("point").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(rows.num_rows, -1).astype(np.int64), rows


def _heaps(saved: pa.Table, clusters: int) -> list[list]:
    heaps: list[list] = [[] for _ in range(clusters)]
    for row in saved.select(["cluster", "rows", "keys"]).to_pylist():
        heaps[row["cluster"]] = list(zip(row["keys"], row["rows"]))
    return heaps


def _save_bucketed(table: DataFrame, folder: str, name: str, buckets: int) -> DataFrame:
    """Store a table by block, so that joining it with another one on the block needs no shuffle."""
    unique = f"{name}_{uuid.uuid4().hex}"
    table.write.bucketBy(buckets, "block").option("path", f"{folder}/{name}").format("parquet").saveAsTable(unique)
    return table.sparkSession.table(unique)


def _usable(vector: Column, dimensions: int) -> Column:
    fine = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.coalesce((F.size(vector) == dimensions) & fine, F.lit(False))


def _moved(spark: SparkSession, heaps: DataFrame, sums: list[list[int]]) -> None:
    """Add what all blocks gained to each cluster's sum and number of members."""
    parts = heaps.select("cluster", F.posexplode("shift").alias("at", "gain")).where("gain <> 0")
    for row in parts.groupBy("cluster", "at").agg(F.sum(F.col("gain").cast("decimal(38,0)")).alias("gain")).collect():
        sums[row["cluster"]][row["at"]] += int(row["gain"])


def cluster_vectors(vectors: DataFrame, *, vec_id: str = "vec_id", vector: str = "embedding", dimensions: int = 64,
                    clusters: int = CLUSTERS, rounds: int = ROUNDS, scale: int = SCALE, seed: int = 2, buckets: int | None = None) -> DataFrame:
    """``vec_id``, ``cluster``, ``distance``, ``cluster_inertia``, ``inertia``, ``centroid``: one row per usable vector.

    A vector is usable if it has ``dimensions`` components, none null or not finite; others have no row.  Components
    become whole numbers, ``floor(scale * x)``; one of 2**27 or more is an error, as its distances would not fit.
    The first centroids are the vectors with the smallest SHA-256 of ``seed:vec_id``, in that order; with fewer vectors
    than ``clusters`` there are fewer.  Each round assigns every vector to the nearest centroid (of equally near
    ones the first) and moves each centroid with members to the floor of their mean.  ``distance`` is squared and
    ``centroid`` the final one.  Repeated rows count as often as they occur; without vectors there are no rows.
    ``buckets`` is the number of tasks of a round, twice the number of cores by default.
    """
    spark = vectors.sparkSession
    folder = run_folder(spark, "centroids")
    buckets = buckets or 2 * spark.sparkContext.defaultParallelism

    def whole(x: Column) -> Column:
        value = F.floor(x.cast("double") * scale)
        return F.when(F.abs(value) < LARGEST, value.cast("int")).otherwise(F.raise_error(F.lit("a component is too large for exact distances")))

    kept = vectors.where(_usable(F.col(vector), dimensions)).select(F.col(vec_id).alias("vec_id"), F.transform(vector, whole).alias("point"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = kept.orderBy(order.asc_nulls_last(), "point").limit(clusters).select("point").collect()
    centroids = np.array([row["point"] for row in first], np.int64).reshape(-1, dimensions)
    place = F.monotonically_increasing_id()
    points = kept.select("*", place.alias("_at")).select(
        F.shiftright("_at", BLOCK_BITS).alias("block"), F.col("_at").bitwiseAND((1 << BLOCK_BITS) - 1).cast("int").alias("row"), "vec_id", "point")
    points = _save_bucketed(points.repartition(buckets, "block"), folder, "points", buckets)

    heaps = spark.createDataFrame([], HEAPS)
    sums = [[0] * (dimensions + 1) for _ in centroids]
    drift = np.zeros(len(centroids))

    def assign(rows: pa.Table, saved: pa.Table) -> pa.Table:
        at, rows = _points(rows)
        held = _heaps(saved, len(centroids))
        shift = settle(at, held, centroids, drift)
        return pa.table({
            "block": pa.array([rows.column("block")[0].as_py()] * len(held), pa.int64()), "cluster": pa.array(range(len(held)), pa.int32()),
            "rows": pa.array([[row for _, row in heap] for heap in held], pa.list_(pa.int32())),
            "keys": pa.array([[key for key, _ in heap] for heap in held], pa.list_(pa.float64())), "shift": pa.array(shift.tolist(), pa.list_(pa.int64()))})

    def finish(rows: pa.Table, saved: pa.Table) -> pa.Table:
        at, rows = _points(rows)
        held = _heaps(saved, len(centroids))
        settle(at, held, centroids, drift)
        cluster = np.empty(len(at), np.int32)
        for number, heap in enumerate(held):
            cluster[[row for _, row in heap]] = number
        distance = ((at - centroids[cluster]) ** 2).sum(1)
        return pa.table({"vec_id": rows.column("vec_id"), "cluster": pa.array(cluster), "distance": pa.array(distance)})

    def with_heaps(work, schema: str) -> DataFrame:
        return points.groupBy("block").cogroup(heaps.groupBy("block")).applyInArrow(work, schema)

    for number in range(rounds if len(centroids) else 0):
        heaps = _save_bucketed(with_heaps(assign, HEAPS), folder, f"heaps_{number}", buckets)
        _moved(spark, heaps, sums)
        before = centroids
        centroids = np.array([[s // total[-1] for s in total[:-1]] if total[-1] else old for total, old in zip(sums, before.tolist())], np.int64)
        steps = np.array([math.dist(a, b) for a, b in zip(before.tolist(), centroids.tolist())]) * (1 + MARGIN)
        others = np.array([np.delete(steps, i).max(initial=0) for i in range(len(steps))])
        drift = drift + steps + others

    with_heaps(finish, f"vec_id {dict(kept.dtypes)['vec_id']}, cluster int, distance long").write.parquet(f"{folder}/assigned")
    assigned = spark.read.parquet(f"{folder}/assigned")
    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    described = spark.createDataFrame(
        [(i, inertia.get(i, 0), sum(inertia.values()), c) for i, c in enumerate(centroids.tolist())],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return assigned.join(F.broadcast(described), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
