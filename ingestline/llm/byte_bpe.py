"""Byte-level BPE: texts to token ids and back, with the ids the vocabulary's own library gives.

A text is cut into pre-tokens by the vocabulary's split pattern.  A minimal perfect hash finds
those that are tokens themselves.  The rest are merged, best rank first, with a heap over
linked bytes.  Merged pre-tokens are remembered up to a bound, as words repeat.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from functools import cached_property, lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import Column, functions as F

from ingestline.llm.words import release_memory

#: The published split pattern of the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
REMEMBERED = 400_000
SLICE_ROWS = 500
ID_BITS = 20
POSITION_BITS = 36
_WORD = (1 << 64) - 1


class PerfectHash:
    """Minimal perfect hash: n keys fill n slots, and one comparison tells a key from a stranger."""

    def __init__(self, keys: list[bytes]):
        self.size = len(keys)
        self.buckets = self.size // 4 + 1
        hashes = np.array([xxhash.xxh3_64_intdigest(key) for key in keys], np.uint64)
        order = np.argsort(hashes % np.uint64(self.buckets), kind="stable")
        groups = np.split(order, np.cumsum(np.bincount(hashes % np.uint64(self.buckets), minlength=self.buckets))[:-1])
        free = np.ones(self.size, bool)
        self.keys: list[bytes] = [b""] * self.size
        self.at = [0] * self.size
        self.shift = [0] * self.buckets
        for bucket in sorted(range(self.buckets), key=lambda b: -len(groups[b])):
            if not len(group := groups[bucket]):
                break
            tries = 1
            while True:  # the first shift that sends the whole bucket to free slots
                shifts = np.arange(tries, tries + 64, dtype=np.uint64)
                slots = self._slot(hashes[group][:, None], shifts[None, :])
                fits = free[slots].all(axis=0)
                if len(group) > 1:
                    ordered = np.sort(slots, axis=0)
                    fits &= (ordered[1:] != ordered[:-1]).all(axis=0)
                if fits.any():
                    break
                tries += 64
            column = int(np.argmax(fits))
            self.shift[bucket] = int(shifts[column])
            for key, slot in zip(group.tolist(), slots[:, column].tolist()):
                free[slot] = False
                self.keys[slot], self.at[slot] = keys[key], key

    def _slot(self, hashes, shift):
        mixed = (hashes ^ (shift * np.uint64(0x9E3779B97F4A7C15))) * np.uint64(0xD6E8FEB86659FD93)
        return (mixed >> np.uint64(32)) % np.uint64(self.size)

    def find(self, key: bytes) -> int:
        """The position of the key in the list it was built from, or -1."""
        h = xxhash.xxh3_64_intdigest(key)
        shift = self.shift[h % self.buckets]
        slot = (((h ^ (shift * 0x9E3779B97F4A7C15 & _WORD)) * 0xD6E8FEB86659FD93 & _WORD) >> 32) % self.size
        return self.at[slot] if self.keys[slot] == key else -1


class _Remembered(dict):
    """Results of a function; of those beyond ``REMEMBERED``, the ones asked for again stay."""

    def __init__(self, compute):
        super().__init__()
        self.compute, self.older = compute, {}

    def __missing__(self, key: str) -> bytes:
        if len(self) > REMEMBERED:
            self.older = dict(self)
            self.clear()
        value = self[key] = self.older.get(key) or self.compute(key)
        return value


class ByteBpe:
    """Encoder and decoder over one rank file, whose ids run from 0 without gaps."""

    def __init__(self, ranks: bytes, pattern: str):
        rows = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, ranks.splitlines()))
        self.tokens = [token for _, token in rows]
        self.pattern = pattern

    @cached_property
    def split(self):
        return regex.compile(self.pattern).findall

    @cached_property
    def whole(self) -> PerfectHash:
        return PerfectHash(self.tokens)

    @cached_property
    def merge(self):
        """A function from bytes to token ids that joins neighbours by rank until no pair is a token."""
        ids = {token: i for i, token in enumerate(self.tokens)}
        single = [ids[bytes([b])] for b in range(256)]
        # Two neighbours' ids lead to the rank of the pair, shifted to leave room for a position.
        pairs = {ids[token[:i]] << ID_BITS | ids[token[i:]]: rank << POSITION_BITS for token, rank in ids.items()
                 for i in range(1, len(token)) if token[:i] in ids and token[i:] in ids}
        rank_of, room = pairs.get, (1 << POSITION_BITS) - 1

        def merge(word: bytes) -> list[int]:
            at, size, heap, left = [single[b] for b in word], len(word), [], 0
            after, before = list(range(1, size + 1)), list(range(-1, size - 1))
            for i, right in enumerate(at):
                if i and (rank := rank_of(left | right)) is not None:
                    heap.append(rank | i - 1)
                left = right << ID_BITS
            heapify(heap)
            while heap:  # the best rank first, and the leftmost of equals
                top = heappop(heap)
                i = top & room
                if at[i] < 0 or (j := after[i]) >= size or rank_of(at[i] << ID_BITS | at[j]) != top - i:
                    continue  # one side has changed since
                at[i], at[j] = new, _ = top >> POSITION_BITS, -1
                after[i] = k = after[j]
                if k < size:
                    before[k] = i
                    if (rank := rank_of(new << ID_BITS | at[k])) is not None:
                        heappush(heap, rank | i)
                if (h := before[i]) >= 0 and (rank := rank_of(at[h] << ID_BITS | new)) is not None:
                    heappush(heap, rank | h)
            return [i for i in at if i >= 0]

        return merge

    @cached_property
    def known(self) -> _Remembered:
        find, merge = self.whole.find, self.merge

        def ids(piece: str) -> bytes:
            word = piece.encode()
            return array("I", merge(word) if (found := find(word)) < 0 else [found]).tobytes()

        return _Remembered(ids)

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.known.__getitem__, self.split(text)))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, array("I", ids)))


@lru_cache(maxsize=2)
def _codec(ranks: bytes, pattern: str) -> ByteBpe:
    return ByteBpe(ranks, pattern)


class Tokenizer:
    """Column functions over a rank file (``token-in-base64 rank`` lines), read once by the driver.

    The file is broadcast: its size is that of the vocabulary, whatever the data.
    """

    def __init__(self, spark, path: str | None = None, pattern: str = SPLIT_PATTERN):
        with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS), "rb") as file:
            self._ranks = spark.sparkContext.broadcast(file.read())
        self._pattern = pattern

    def encode(self, text: Column | str) -> Column:
        """Token ids of each whole text as BINARY, four little-endian bytes an id.

        No text is cut and no special token is recognised.  A null or empty text has no ids.
        """
        ranks, pattern = self._ranks, self._pattern

        @F.arrow_udf("binary")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = _codec(ranks.value, pattern)
            for texts in batches:
                for at in range(0, len(texts), SLICE_ROWS):
                    yield pa.array([codec.encode(text.as_py() or "") for text in texts[at : at + SLICE_ROWS]], pa.binary())
                release_memory()

        return encode(text)

    def decode(self, ids: Column | str) -> Column:
        """The bytes that ids from ``encode`` stand for, as BINARY; null ids give no bytes."""
        ranks, pattern = self._ranks, self._pattern

        @F.arrow_udf("binary")
        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = _codec(ranks.value, pattern)
            for ids in batches:
                for at in range(0, len(ids), SLICE_ROWS):
                    yield pa.array([codec.decode(value.as_py() or b"") for value in ids[at : at + SLICE_ROWS]], pa.binary())
                release_memory()

        return decode(ids)
