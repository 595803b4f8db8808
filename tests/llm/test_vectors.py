"""Clustering and near-duplicate links of small vectors made up for the test, against plain Python."""

import hashlib
import math
import random

import pytest

from ingestline.llm.centroids import cluster_vectors
from ingestline.llm.near_vectors import link_near_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, cluster string"
ODD = [
    (900, None, 1, "x"), (901, [], 1, "x"), (902, [0.0, 0.0, 0.0, 0.0], 1, "x"), (903, [1.0, None, 0.0, 0.0], 1, "x"),
    (904, [float("nan"), 1.0, 0.0, 0.0], 1, "x"), (905, [float("inf"), 1.0, 0.0, 0.0], 1, "x"), (906, [1.0, 0.0, 0.0], 1, "x"), (907, [1.0, 0.0, 0.0, 0.0], None, "x"),
]


def _vectors():
    draw = random.Random(4)
    rows = []
    for i in range(300):
        near = rows[draw.randrange(len(rows))][1] if rows and draw.random() < 0.5 else [draw.gauss(0, 1) for _ in range(4)]
        rows.append((i, [x + draw.gauss(0, 0.04) for x in near] if draw.random() < 0.8 else near, draw.randrange(3), None))
    return rows + [rows[7], rows[7], (5000, rows[9][1], rows[9][2], None)] + ODD


@pytest.fixture(scope="module")
def vectors(spark):
    return spark.createDataFrame(_vectors(), SCHEMA).repartition(5)


def _usable(vector):
    return vector is not None and len(vector) == 4 and all(x is not None and math.isfinite(x) for x in vector)


def test_clusters_equal_plain_rounds(vectors):
    rows = [(r.vec_id, [math.floor(256 * x) for x in r.embedding]) for r in vectors.collect() if _usable(r.embedding)]
    centroids = [p for _, p in sorted(rows, key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))[:9]]

    def nearest(point):
        return min((sum((a - b) ** 2 for a, b in zip(point, c)), i) for i, c in enumerate(centroids))

    for _ in range(5):
        members = [[] for _ in centroids]
        for _, point in rows:
            members[nearest(point)[1]].append(point)
        centroids = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, centroids)]
    expected = sorted((i, nearest(p)[1], nearest(p)[0]) for i, p in rows)
    got = cluster_vectors(vectors, dimensions=4, clusters=9, buckets=3).collect()
    assert sorted((r.vec_id, r.cluster, r.distance) for r in got) == expected
    assert {r.inertia for r in got} == {sum(distance for *_, distance in expected)}
    assert all(r.centroid == centroids[r.cluster] for r in got)


def test_fewer_vectors_than_clusters_and_none(spark):
    two = spark.createDataFrame([(1, [0.5, 0.0, 0.0, 0.0], 1, "x"), (2, [0.0, -0.5, 0.0, 0.0], 1, "x")], SCHEMA)
    assert sorted((r.distance, r.inertia) for r in cluster_vectors(two, dimensions=4, buckets=2).collect()) == [(0, 0), (0, 0)]
    assert cluster_vectors(two.limit(0), dimensions=4, buckets=2).count() == 0
    assert link_near_vectors(two.limit(0), dimensions=4).count() == 0


def test_a_component_too_large_for_exact_distances_is_an_error(spark):
    huge = spark.createDataFrame([(1, [1e9, 0.0, 0.0, 0.0], 1, "x")], SCHEMA)
    with pytest.raises(Exception, match="too large for exact distances"):
        cluster_vectors(huge, dimensions=4, buckets=2)


@pytest.mark.parametrize("block_bits", [13, 3])
def test_links_equal_all_comparisons(vectors, block_bits):
    rows = vectors.collect()

    def unit(r):
        if r.label is None or not _usable(r.embedding) or not any(r.embedding):
            return None
        size = math.sqrt(sum(x * x for x in r.embedding))
        return [x / size for x in r.embedding]

    units = [unit(r) for r in rows]
    links = [[j for j, v in enumerate(units) if i != j and u and v and rows[i].label == rows[j].label and sum(a * b for a, b in zip(u, v)) >= 0.98] for i, u in enumerate(units)]
    least = [r.vec_id for r in rows]
    while (lower := [min([least[i], *(least[j] for j in links[i])]) for i in range(len(rows))]) != least:
        least = lower
    expected = sorted((r.vec_id, len(n), c, r.vec_id == c) for r, n, c in zip(rows, links, least))
    assert sorted(map(tuple, link_near_vectors(vectors, dimensions=4, block_bits=block_bits).collect())) == expected
