"""Near-duplicate documents: MinHash with tensored banding, confirmed on full shingle sets.

Two small collections of band hashes are computed for each document.  Every pair of one band from
each collection is a table key, so m + m bands serve m * m tables.  Documents that meet in
a table form neighbourhoods.  Inside a neighbourhood, an inverted index of each document's
rarest shingles finds all pairs that can reach the similarity, and their full sets decide.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ingestline.llm.components import connected_components
from ingestline.llm.words import FOLDED, binary_texts, hash_runs, hash_words, mix, release_memory
from ingestline.plans.workspace import run_folder

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
BANDS = 14
BAND_ROWS = 3
TASK_SHINGLES = 20_000_000
_LAST = np.uint64(0xFFFFFFFFFFFFFFFF)


def shingle_sets(texts: list[bytes | None]) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; one for a text of fewer words, none without words."""
    words, first = hash_words(texts, FOLDED)
    runs = hash_runs(words, SHINGLE_WORDS)
    out = []
    for start, end in zip(first[:-1].tolist(), first[1:].tolist()):
        if end - start >= SHINGLE_WORDS:
            out.append(np.unique(runs[start : end - SHINGLE_WORDS + 1]))
        else:
            out.append(mix(hash_runs(words[start:end], end - start) + np.uint64(end - start)) if end > start else words[:0])
    return out


def _band_hashes(sets: list[np.ndarray]) -> np.ndarray:
    """One row per non-empty set: the band hashes of both collections."""
    flat, first = np.concatenate(sets), np.cumsum([0, *map(len, sets)])[:-1]
    seeds = mix(np.arange(1, 4 * BANDS * BAND_ROWS + 1, dtype=np.uint64)).reshape(-1, 2)
    out = np.zeros((len(sets), 2 * BANDS), np.uint64)
    work = np.empty_like(flat)
    for i, (mask, factor) in enumerate(seeds):
        np.bitwise_xor(flat, mask, out=work)
        work *= factor | np.uint64(1)
        band = out[:, i // BAND_ROWS]
        band *= np.uint64(0x9E3779B97F4A7C15)
        band += mix(np.minimum.reduceat(work, first))
    return out


def _sketch(texts: pa.Array) -> pa.Array:
    """The size and digest of each text's shingle set, and its band hashes."""
    sizes, digests, bands = [], [], []
    values, at = binary_texts(texts), 0
    while at < len(values):
        stop, size = at + 1, len(values[at] or b"")
        while stop < len(values) and size < 1 << 20:
            size += len(values[stop] or b"")
            stop += 1
        sets = shingle_sets(values[at:stop])
        sizes += map(len, sets)
        digests += [np.array([s.sum(), mix(s.copy()).sum(), len(s)], np.uint64).tobytes() for s in sets]
        full = [s for s in sets if len(s)]
        found = iter(_band_hashes(full).view(np.int64) if full else ())
        bands += [next(found) if len(s) else None for s in sets]
        at = stop
    release_memory()
    return pa.StructArray.from_arrays(
        [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
        names=["n_shingles", "digest", "bands"])


def link_sets(ids: list[int], sets: list[np.ndarray], percent: int) -> dict[int, int]:
    """The smallest id linked to each id, over chains of sets whose Jaccard similarity is ``percent`` or more.

    Sets are taken by size.  Two similar sets share one of the rarest shingles of each, so only sets that do
    are compared.  The index keeps the sets of a shingle by chain: one link with a chain settles all of its sets, so
    a large group of copies costs about one comparison for each.
    """
    order = sorted(range(len(ids)), key=lambda i: len(sets[i]))
    tokens, where, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(tokens), np.int64)
    rank[np.argsort(counts, kind="stable")] = np.arange(len(tokens))
    ranked = np.split(rank[where], np.cumsum([len(s) for s in sets])[:-1])
    above = list(range(len(ids)))

    def top(i: int) -> int:
        while above[i] != i:
            above[i] = i = above[above[i]]
        return i

    def similar(i: int, j: int) -> bool:
        if 100 * len(sets[j]) < percent * len(sets[i]):
            return False
        both = len(np.intersect1d(ranked[i], ranked[j], assume_unique=True))
        return 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both)

    index: dict[int, dict[int, list[int]]] = {}
    for i in order:
        size = len(sets[i])
        rare = np.sort(ranked[i])[: size - (percent * size + 99) // 100 + 1].tolist()
        compared: set[int] = set()
        for token in rare:
            chains = index.setdefault(token, {})
            for old in [chain for chain in chains if above[chain] != chain]:  # joined to another one since
                few, many = sorted((chains.pop(old), chains.get(top(old), [])), key=len)
                many.extend(few)
                chains[top(old)] = many
            for chain, members in list(chains.items()):
                if top(chain) == top(i):
                    continue
                for j in reversed(members):
                    if j not in compared:
                        compared.add(j)
                        if similar(i, j):
                            above[top(i)] = top(chain)
                            break
        for token in rare:
            index[token].setdefault(top(i), []).append(i)
    least: dict[int, int] = {}
    for i in range(len(ids)):
        least[top(i)] = min(ids[i], least.get(top(i), ids[i]))
    return {ids[i]: least[top(i)] for i in range(len(ids))}


def _neighbourhoods(sketches: DataFrame) -> DataFrame:
    """``doc_id``, ``near``: documents with the same ``near`` may be linked; those without a row are alone."""
    half = [F.slice("bands", 1 + side * BANDS, BANDS) for side in (0, 1)]
    # A table key can only be shared if a band of each collection is.
    bands = sketches.select("doc_id", F.posexplode("bands").alias("band", "hash"))
    shared = bands.groupBy("band", "hash").agg(F.count("*").alias("rows")).where("rows > 1").select("band", "hash")
    met = (bands.join(shared, ["band", "hash"]).groupBy("doc_id").agg(F.min("band").alias("low"), F.max("band").alias("high"))
           .where(f"low < {BANDS} and high >= {BANDS}").select("doc_id"))
    keys = (sketches.join(met, "doc_id", "left_semi")
            .select("doc_id", half[1].alias("right"), F.posexplode(half[0]).alias("i", "left"))
            .select("doc_id", "i", "left", F.posexplode("right").alias("j", "right"))
            .select("doc_id", F.xxhash64("i", "left", "j", "right").alias("key")))
    hubs = keys.groupBy("key").agg(F.min("doc_id").alias("hub"), F.count("*").alias("rows")).where("rows > 1").select("key", "hub")
    edges = keys.join(hubs, "key").where("doc_id > hub").select(F.col("doc_id").alias("a"), F.col("hub").alias("b"))
    found = connected_components(edges)
    return found.select(F.col("node").alias("doc_id"), F.col("root").alias("near")).union(found.select("root", "root").distinct())


def find_near_copies(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                     percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``.

    Words lie between ASCII white space, A-Z in lower case.  Documents whose sets of five-word shingles have a
    Jaccard similarity of ``percent`` or more are linked; ``component_id`` is the smallest id that
    links lead to and ``kept`` tells whether that is the row's own.  A text of one to four words is one shingle; a null
    text or one without words has none and stands alone.  Ids are whole numbers; rows with a null
    id stand alone.  A pair just at the similarity is missed with a probability below 0.001.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "near-copies")
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    sketch = F.arrow_udf(_sketch, "n_shingles long, digest binary, bands array<long>")
    texts.select("doc_id", sketch("text").alias("s")).select("doc_id", "s.*").write.parquet(f"{folder}/sketches")
    sketches = spark.read.parquet(f"{folder}/sketches")

    # Equal sets are one class, named by its smallest id.
    classes = sketches.where("n_shingles > 0 and doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("class_id"))
    heads = sketches.join(classes.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi")
    near = _neighbourhoods(heads.select("doc_id", "bands"))
    sized = near.join(heads.select("doc_id", "n_shingles").distinct(), "doc_id")
    # Neighbourhoods beyond a task's memory are cut into blocks, and each pair of blocks is a task.
    blocks = sized.groupBy("near").agg(F.ceil(F.sum("n_shingles") / TASK_SHINGLES).cast("int").alias("blocks"))
    tasks = (sized.join(blocks, "near").withColumn("mine", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("doc_id", "near", F.least("mine", "other").alias("one"), F.greatest("mine", "other").alias("two")))

    def link(table: pa.Table) -> pa.Table:
        ids = table.column("doc_id").to_pylist()
        found = link_sets(ids, shingle_sets(binary_texts(table.column("text"))), percent)
        return pa.table({"a": pa.array(found.keys(), pa.int64()), "b": pa.array(found.values(), pa.int64())})

    links = texts.join(tasks, "doc_id").groupBy("near", "one", "two").applyInArrow(link, "a long, b long")
    roots = connected_components(links).select(F.col("node").alias("class_id"), "root")
    named = classes.join(roots, "class_id", "left").select("digest", F.coalesce("root", "class_id").alias("component_id"))
    found = sketches.join(named, (sketches["digest"] == named["digest"]) & (sketches["n_shingles"] > 0) & sketches["doc_id"].isNotNull(), "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_copies(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, one document of each component, with all their columns."""
    dropped = find_near_copies(docs, doc_id=doc_id, text=text).where("not kept").select(F.col("doc_id").alias("_id"))
    return docs.join(dropped, docs[doc_id] == dropped["_id"], "left_anti")
