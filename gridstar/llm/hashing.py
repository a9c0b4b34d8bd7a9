"""Word and n-gram hashes of whole Arrow batches, computed with numpy instead of a Python loop per word."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)

# Space, tab, line feed, vertical tab, form feed and carriage return end a word; A-Z count as a-z.
IS_WORD = np.ones(256, dtype=bool)
IS_WORD[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (two xor-shift multiplies)."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    h = (h ^ (h >> np.uint64(29))) * _MIX
    return h ^ (h >> np.uint64(32))


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    tables = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        table = np.full(size, np.uint64(base))
        table[0] = 1
        tables.append(np.multiply.accumulate(table))
    return tables[0], tables[1]


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows of about ``limit`` bytes.

    Yields first row, end row, the UTF-8 bytes of the run and each row's
    offset in them.  A longer text makes a run of its own.  Null texts are
    empty.
    """
    if len(column) == 0:
        return
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    low = 0
    while low < len(column):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + limit, "right")) - 1)
        yield low, high, data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]
        low = high


def word_bounds(text: np.ndarray, offsets: np.ndarray, is_word: np.ndarray = IS_WORD) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and each row's position in the list of words."""
    inside = np.zeros(len(text) + 2, dtype=bool)
    inside[1:-1] = is_word[text]
    starts = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    edge = offsets[(offsets > 0) & (offsets < len(text))]  # a word never runs on into the next row
    starts[edge] = inside[1:-1][edge]
    ends[edge - 1] = inside[1:-1][edge - 1]
    start = np.flatnonzero(starts)
    return start, np.flatnonzero(ends) + 1, np.searchsorted(start, offsets)


def hash_spans(text: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of each span of bytes, from one running polynomial sum over the block."""
    size = max(BLOCK_BYTES, 1 << (len(text) + 1).bit_length())
    power, inverse = _powers(size)
    sums = np.zeros(len(text) + 1, dtype=np.uint64)
    np.cumsum((text.astype(np.uint64) + np.uint64(1)) * power[: len(text)], out=sums[1:])
    return mix((sums[end] - sums[start]) * inverse[start])


def word_hashes(text: np.ndarray, offsets: np.ndarray, is_word: np.ndarray = IS_WORD) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every lower-cased word, and each row's position in the list of words."""
    start, end, rows = word_bounds(text, offsets, is_word)
    return hash_spans(LOWER[text], start, end), rows


def ngram_hashes(words: np.ndarray, n: int, gaps: tuple[int, ...] | None = None) -> np.ndarray:
    """Hash of the n words from each position on; ``gaps`` picks other distances than 0, 1, ... n-1."""
    steps = gaps or tuple(range(n))
    count = max(0, len(words) - steps[-1])
    out = np.full(count, np.uint64(n * 31 + steps[-1]))
    for step in steps:
        out = out * np.uint64(_BASE) + words[step : step + count]
    return mix(out)


def shingle_sets(column: pa.Array, n: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and sorted distinct n-word shingle hashes of every text.

    A text of fewer words is one shingle of all its words; a text without
    words has none.
    """
    for low, _, text, offsets in text_blocks(column):
        words, rows = word_hashes(text, offsets)
        shingles = ngram_hashes(words, n)
        for row, (first, last) in enumerate(zip(rows[:-1], rows[1:], strict=True), low):
            if last - first >= n:
                yield row, np.unique(shingles[first : last - n + 1])
            else:
                yield row, ngram_hashes(words[first:last], int(last - first))[:1] if last > first else words[:0]
