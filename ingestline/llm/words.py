"""Vectorised word hashing for whole documents.

A word is a maximal run of bytes that a ``WordRule`` keeps.  Documents of an
Arrow batch are hashed together with numpy, a quarter of a megabyte at a time, so the
cost per word stays far below a Python loop and memory stays bounded.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = 0x20
#: Text that is hashed at a time.  Hashing needs many times this in working memory, which a worker tends to keep.
CHUNK_BYTES = 1 << 18
_BASE = np.uint64(0x9E3779B97F4A7C15)
_UNBASE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


@dataclass(frozen=True)
class WordRule:
    """``table`` maps each byte to itself, to its lower case, or to a space if it separates words."""

    table: bytes

    def split(self, text: bytes) -> list[bytes]:
        return text.translate(self.table).split()


def _rule(separators: Iterable[int], lower: bool) -> WordRule:
    table = bytearray(bytes(range(256)).lower() if lower else bytes(range(256)))
    for byte in separators:
        table[byte] = SPACE
    return WordRule(bytes(table))


BLANKS = (SPACE, *range(0x09, 0x0E))
#: Words between ASCII white space, as written.
PLAIN = _rule(BLANKS, lower=False)
#: Words between ASCII white space, with A-Z in lower case.
FOLDED = _rule(BLANKS, lower=True)
#: Runs of digits, a-z (A-Z in lower case) and non-ASCII characters.
LETTERS = _rule((*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)), lower=True)


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values in place, one to one."""
    h ^= h >> np.uint64(30)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    up, down = np.full(size, _BASE), np.full(size, _UNBASE)
    up[0] = down[0] = 1
    letters = mix(np.arange(1, 257, dtype=np.uint64))
    return np.multiply.accumulate(up), np.multiply.accumulate(down), letters


def _hash_piece(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each word of translated text."""
    raw = np.frombuffer(data, np.uint8)
    edge = np.flatnonzero(np.diff(raw != SPACE, prepend=False, append=False))
    start, end = edge[::2], edge[1::2]
    size = 1 << max(CHUNK_BYTES.bit_length() - 1, int(len(raw)).bit_length())
    up, down, letters = _powers(size)
    total = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(letters[raw] * up[: len(raw)], out=total[1:])
    return start, mix((total[end] - total[start]) * down[start] + (end - start).astype(np.uint64))


def hash_words(texts: list[bytes | None], rule: WordRule) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words, document after document, and where each document's words begin.

    The second array has one entry more than there are documents.  A null text has no words.
    """
    data = b" ".join(text or b"" for text in texts).translate(rule.table)
    first = np.cumsum([0, *(len(text or b"") + 1 for text in texts)])
    starts, hashes, at = [], [], 0
    while at < len(data):
        stop = at + CHUNK_BYTES
        if stop < len(data):
            cut = data.rfind(b" ", at, stop)
            cut = cut if cut >= 0 else data.find(b" ", stop)
            stop = cut + 1 if cut >= 0 else len(data)
        start, found = _hash_piece(data[at:stop])
        starts.append(start + at)
        hashes.append(found)
        at = stop
    if not starts:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), first)


def hash_runs(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of each run of ``length`` consecutive words; runs may span documents."""
    count = max(0, len(words) - length + 1)
    out = np.zeros(count, np.uint64)
    for i in range(length):
        out *= _BASE
        out += words[i : i + count]
    return mix(out)


def binary_texts(column: pa.ChunkedArray | pa.Array) -> list[bytes | None]:
    return column.cast(pa.large_binary()).to_pylist()


def release_memory() -> None:
    """Give back what Arrow has freed; a worker would hold it while it waits for its next task."""
    pa.default_memory_pool().release_unused()


def small_batches(batches: Iterable[pa.RecordBatch], text: str, limit: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of one batch hold about ``limit`` bytes, one row at least."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = sizes[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(sizes, before + limit, "right")))
            yield batch.slice(at, stop - at)
            at = stop
