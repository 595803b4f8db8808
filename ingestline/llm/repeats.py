"""Remove passages that repeat anywhere in the corpus, by seed and extend.

Seeds are winnowed anchors: of any run of words as long as a passage, at least the one with
the smallest hash is picked, and equal passages pick the same ones.  Anchors found more than once are joined back
to their documents and extended both ways over every window that picked them.  Windows are then matched
as wholes, so the words removed are exactly those of repeated windows.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ingestline.llm.words import PLAIN, binary_texts, hash_runs, hash_words

WINDOW_WORDS = 35
ANCHOR_WORDS = 8
SLICE_BYTES = 8 << 20


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` neighbours."""
    span = 1
    while span * 2 <= width:
        values = pick(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return pick(values[: len(values) - rest], values[rest:]) if rest else values


def _anchors(words: np.ndarray, first: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of all documents (word position, hash), then all windows (start, hash of the anchor inside)."""
    starts = np.arange(max(0, len(words) - window + 1))
    starts = starts[starts + window <= np.repeat(first[1:], np.diff(first))[: len(starts)]]
    if not len(starts):
        return starts, np.zeros(0, np.uint64), starts, np.zeros(0, np.uint64)
    grams, reach = hash_runs(words, ANCHOR_WORDS), window - ANCHOR_WORDS + 1
    low = _sliding(grams, reach, np.minimum)
    inside = np.zeros_like(low)  # windows across documents pick nothing
    inside[starts] = low[starts]
    edge = np.zeros(reach - 1, np.uint64)
    best = _sliding(np.concatenate([edge, inside, edge]), reach, np.maximum)
    at = np.flatnonzero(best == grams)
    return at, grams[at], starts, low[starts]


def _slices(texts: list[bytes | None]):
    at = 0
    while at < len(texts):
        stop, size = at + 1, len(texts[at] or b"")
        while stop < len(texts) and size < SLICE_BYTES:
            size += len(texts[stop] or b"")
            stop += 1
        yield at, texts[at:stop]
        at = stop


def _lists(values: pa.Array, at: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """One list per document of the values whose word positions ``at`` lie in it."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(at, bounds), pa.int32()), values)


def _seed(window: int):
    def seed(texts: pa.Array) -> pa.Array:
        out = []
        for _, part in _slices(binary_texts(texts)):
            words, first = hash_words(part, PLAIN)
            at, hashes, _, _ = _anchors(words, first, window)
            # One row for each anchor of a document, however often a line is repeated there.
            doc = np.searchsorted(first, at, "right") - 1
            order = np.lexsort((hashes, doc))
            doc, hashes = doc[order], hashes[order]
            new = np.flatnonzero((np.diff(doc, prepend=-1) != 0) | (np.diff(hashes, prepend=np.uint64(0)) != 0))
            pairs = pa.StructArray.from_arrays(
                [pa.array(hashes[new].view(np.int64)), pa.array(np.diff(new, append=len(doc)))], names=["anchor", "times"])
            out.append(pa.ListArray.from_arrays(pa.array(np.searchsorted(doc[new], np.arange(len(part) + 1)), pa.int32()), pairs))
        return pa.concat_arrays(out) if out else pa.array([], pa.list_(pa.struct({"anchor": pa.int64(), "times": pa.int64()})))

    return seed


def _extend(window: int):
    def extend(texts: pa.Array, repeated: pa.Array, _: pa.Array) -> pa.Array:
        """Start and hash of each window whose anchor is among the repeated ones of its document."""
        out, hits = [], repeated.to_pylist()
        for base, part in _slices(binary_texts(texts)):
            words, first = hash_words(part, PLAIN)
            _, _, start, anchor = _anchors(words, first, window)
            known = np.unique(np.array([h for found in hits[base : base + len(part)] for h in found or ()], np.int64).view(np.uint64))
            change = np.flatnonzero(np.diff(anchor, prepend=~anchor[:1]))  # neighbours mostly share their anchor
            again = np.repeat(np.isin(anchor[change], known), np.diff(change, append=len(anchor)))
            start = start[again]
            runs = hash_runs(words, window)
            offset = np.repeat(first[:-1], np.diff(first))[start]
            pairs = pa.StructArray.from_arrays(
                [pa.array((start - offset).astype(np.int32)), pa.array(runs[start].view(np.int64))], names=["start", "hash"])
            out.append(_lists(pairs, start, first))
        return pa.concat_arrays(out) if out else pa.array([], pa.list_(pa.struct({"start": pa.int32(), "hash": pa.int64()})))

    return extend


def _cut(window: int):
    def cut(texts: pa.Array, starts: pa.Array) -> pa.Array:
        """The number of words, the number removed and the text that is left."""
        counts, removed, kept = [], [], []
        for text, windows in zip(binary_texts(texts), starts):
            words = PLAIN.split(text or b"")
            if len(windows := np.array(windows.as_py() or [], np.int64)):
                depth = np.zeros(len(words) + 1, np.int64)
                np.add.at(depth, windows, 1)
                np.add.at(depth, windows + window, -1)
                keep = np.cumsum(depth[:-1]) == 0
            else:
                keep = np.ones(len(words), bool)
            counts.append(len(words))
            removed.append(len(words) - int(keep.sum()))
            kept.append(b" ".join(compress(words, keep.tolist())))
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                                          names=["n_words", "n_removed", "kept_text"])

    return cut


def remove_repeats(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_words``, ``n_removed``, ``kept_text``.

    Words lie between ASCII white space and are compared as written.  A word is removed if it lies in
    ``window`` consecutive words of its document that also start anywhere else, in the same document
    or another.  All documents are judged as given, so no copy of a repeated passage is left.  Kept words are
    joined by single spaces.  A null text has no words; a text shorter than a window is left whole.  Repeated
    rows repeat each other.  ``window`` must be at least the eight words of an anchor.
    """
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.xxhash64(doc_id, text).alias("row"))
    seeds = texts.select("row", F.inline(F.arrow_udf(_seed(window), "array<struct<anchor: long, times: long>>")("text")))
    repeated = seeds.groupBy("anchor").agg(F.sum("times").alias("times")).where("times > 1").select("anchor")
    hits = seeds.select("row", "anchor").join(repeated, "anchor").groupBy("row").agg(F.collect_set("anchor").alias("anchors"))

    extend = F.arrow_udf(_extend(window), "array<struct<start: int, hash: long>>")
    # Given the id too, all joins with the texts read the same columns and so share one shuffle of them.
    windows = texts.join(hits, "row").select("row", F.inline(extend("text", "anchors", "doc_id")))
    again = windows.groupBy("hash").count().where("count > 1").select("hash")
    covered = windows.join(again, "hash").groupBy("row").agg(F.collect_set("start").alias("starts"))

    cut = F.arrow_udf(_cut(window), "n_words long, n_removed long, kept_text string")
    return texts.join(covered, "row", "left").select("doc_id", cut("text", "starts").alias("cut")).select("doc_id", "cut.*")
