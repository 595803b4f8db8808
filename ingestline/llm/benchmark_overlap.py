"""Find, and cut out, passages of test items that leaked into training documents.

The normalised items form a generalised suffix automaton.  Each document's words
stream through it while the length of the longest match ending at each word is
tracked, so every occurrence of every window of an item is found in one pass.

The automaton is sent to the executors.  Its size is bounded: item sets beyond
``block_words`` words are split into blocks of whole items, and the documents
pass through one block after another without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql import types as T

from ingestline.llm.words import LETTERS, binary_texts, hash_words, release_memory, small_batches

WINDOW_WORDS = 13
COVERAGE_PERCENT = 5
BLOCK_WORDS = 200_000


class ItemAutomaton:
    """Generalised suffix automaton over the word hashes of test items."""

    def __init__(self, items: list[tuple[str, np.ndarray]], window: int):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.vocabulary = np.unique(np.concatenate([words for _, words in items] or [np.zeros(0, np.uint64)]))
        coded = [(item, np.searchsorted(self.vocabulary, words).tolist()) for item, words in items if len(words)]
        ends: list[tuple[int, str]] = []
        for item, words in coded:
            state = 0
            for at, word in enumerate(words):
                state = self._extend(state, word)
                if at + 1 >= window:
                    ends.append((state, item))
        # Which items hold the strings of a state: its own ends and those of the states that link to it.
        self.items: dict[int, set[str]] = {}
        for state, item in ends:
            self.items.setdefault(state, set()).add(item)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            parent = self.link[state]
            if state in self.items and self.length[parent] >= window:
                self.items.setdefault(parent, set()).update(self.items[state])
        # Items shorter than a window count when they occur whole.
        self.short: dict[int, list[tuple[int, str]]] = {}
        for item, words in coded:
            if len(words) < window:
                state = 0
                for word in words:
                    state = self.next[state][word]
                self.short.setdefault(state, []).append((len(words), item))
        self.least = min([window, *(len(words) for _, words in coded)])

    def _new(self, length: int, edges: dict[int, int], link: int) -> int:
        self.next.append(edges)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, state: int, target: int, word: int) -> int:
        """The state of the strings of ``target`` that extend ``state`` by ``word``."""
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._new(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, self.next[last][word], word)
        new = self._new(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, self.next[last][word], word)
        return new

    def matches(self, words: np.ndarray) -> tuple[list[tuple[int, int]], set[str]]:
        """Word spans of one document that lie in occurrences of windows, and the items those come from."""
        spans: list[tuple[int, int]] = []
        found: set[str] = set()
        if not len(self.vocabulary) or len(words) < self.least:
            return spans, found
        codes = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        known = self.vocabulary[codes] == words
        edge = np.flatnonzero(np.diff(known, prepend=False, append=False))
        for start, end in zip(edge[::2], edge[1::2]):  # a word of no item ends every match
            if end - start >= self.least:
                self._walk(int(start), codes[start:end].tolist(), spans, found)
        return spans, found

    def _walk(self, start: int, codes: list[int], spans: list[tuple[int, int]], found: set[str]) -> None:
        state = matched = 0
        for at, word in enumerate(codes, start + 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.next[state]:
                state, matched = self.next[state][word], matched + 1
            top = state
            if matched >= self.window:
                while self.length[self.link[top]] >= self.window:
                    top = self.link[top]
                found |= self.items[top]
                add_span(spans, at - self.window, at)
            if self.short:
                while top > 0:
                    for size, item in self.short.get(top, ()):
                        if matched >= size:
                            found.add(item)
                            add_span(spans, at - size, at)
                    top = self.link[top]


def add_span(spans: list[tuple[int, int]], start: int, end: int) -> None:
    """Add a span that ends no earlier than those before it, merging overlaps."""
    while spans and spans[-1][1] >= start:
        start = min(start, spans.pop()[0])
    spans.append((start, end))


def _merge(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans, key=lambda span: span[1]):
        add_span(merged, start, end)
    return merged


@lru_cache(maxsize=2)
def _automaton(items: tuple[tuple[str, bytes | None], ...], window: int) -> ItemAutomaton:
    words, first = hash_words([text for _, text in items], LETTERS)
    return ItemAutomaton([(item, words[first[i] : first[i + 1]]) for i, (item, _) in enumerate(items)], window)


def _without(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """The text without the words of the spans and what stands between them."""
    marks = np.frombuffer(text.translate(LETTERS.table), np.uint8) != 0x20
    edge = np.flatnonzero(np.diff(marks, prepend=False, append=False))
    kept, at = [], 0
    for start, end in spans:
        kept.append(text[at : edge[2 * start]])
        at = edge[2 * end - 1]
    return b"".join([*kept, text[at:]])


def find_overlap(docs: DataFrame, items: DataFrame, *, item_id: str = "item_id", text: str = "text",
                 window: int = WINDOW_WORDS, coverage_percent: int = COVERAGE_PERCENT,
                 clean_text: str | None = None, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Add to each document what it shares with the test items.

    Words are runs of digits, letters a-z (upper case folded) and non-ASCII characters.  A
    window is ``window`` consecutive words of an item; a shorter item is one window, an item
    without words none.  New columns: ``n_words``; ``spans`` (first word, word after the last) of
    the words inside occurrences of windows; ``n_hit``, how many words those are; ``items``, the
    sorted ids (as text) of the items with such windows; ``contaminated``, whether at least one
    word and ``coverage_percent`` of all words are hit.  With ``clean_text``, a column of
    that name holds the text of contaminated documents without the spans, and others' text as it is.

    A null text has no words and stays null.  Rows are never dropped; repeated rows are judged alike.
    An item with a null id or text is ignored.  Columns of ``docs`` with a new column's name are replaced.
    """
    items = items.select(F.col(item_id).cast("string").alias("id"), F.col("text").alias("text")).dropna()
    size = items.agg(F.sum(F.length("text") / 2)).first()[0] or 0
    blocks = int(size // (block_words * 2)) + 1
    new = ("n_words", "spans", "n_hit", "items", "contaminated", *([clean_text] if clean_text and clean_text != text else []))
    docs = docs.drop(*new)
    spans_type = T.ArrayType(T.ArrayType(T.IntegerType()))
    out = docs.withColumns({"n_words": F.lit(0).cast("long"), "spans": F.lit(None).cast(spans_type),
                            "items": F.lit(None).cast("array<string>")})
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in out.schema.fields])
    for block in range(blocks):
        # One block is bounded by block_words, so it may go through the driver.
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        shared = docs.sparkSession.sparkContext.broadcast(
            tuple(sorted((row["id"], row["text"].encode()) for row in rows)))

        def scan(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            automaton = _automaton(shared.value, window)
            for batch in small_batches(batches, text):
                words, first = hash_words(binary_texts(batch.column(text)), LETTERS)
                spans, found = batch.column("spans").to_pylist(), batch.column("items").to_pylist()
                for i in range(batch.num_rows):
                    here, ids = automaton.matches(words[first[i] : first[i + 1]])
                    spans[i] = _merge([*map(tuple, spans[i] or ()), *here])
                    found[i] = sorted({*(found[i] or ()), *ids})
                for name, values in (("n_words", np.diff(first)), ("spans", spans), ("items", found)):
                    at = batch.schema.get_field_index(name)
                    field = batch.schema.field(at)
                    batch = batch.set_column(at, field, pa.array(values, field.type))
                yield batch
                release_memory()

        out = out.mapInArrow(scan, schema)
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span[1] - span[0])
    out = out.withColumn("n_hit", hit).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= coverage_percent * F.col("n_words")))
    if clean_text:
        @F.udf("string")
        def cut(value: str | None, spans: list[list[int]]) -> str | None:
            return value if value is None else _without(value.encode(), spans).decode()

        out = out.withColumn(clean_text, F.when(F.col("contaminated"), cut(text, "spans")).otherwise(F.col(text)))
    return out


def drop_contaminated(docs: DataFrame, items: DataFrame, *, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that are not contaminated by the test items, with all their columns."""
    packed = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    return find_overlap(packed, items).where("not contaminated").select("row.*")
