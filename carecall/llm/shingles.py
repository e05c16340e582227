"""Word shingles of Arrow text columns, hashed with whole-column NumPy operations.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; A-Z count as a-z. A text's set holds every distinct
run of five words, or its whole word sequence when it has fewer than five.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

WORDS = 5
#: Bits kept of each shingle's hash; the bits above hold the text's place in its slice.
HASH_BITS = 48
SLICE_BYTES = 1 << 18
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _byte_codes() -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
    codes[65:91] = codes[97:123]
    return codes


@cache
def _common_powers() -> tuple[np.ndarray, np.ndarray]:
    return _powers(SLICE_BYTES)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(n, _BASE)
    down = np.full(n, np.uint64(pow(int(_BASE), -1, 1 << 64)))
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """At least the first n powers of an odd base, and of its inverse modulo 2^64. Only those for a slice stay in memory."""
    return _common_powers() if n <= SLICE_BYTES else _powers(n)


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offsets of its rows; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8)
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(offsets: np.ndarray, most: int = SLICE_BYTES, rows: int = 1 << 15) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``most`` bytes (or one longer row) and ``rows`` rows."""
    at, n = 0, len(offsets) - 1
    while at < n:
        end = int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1
        end = min(max(end, at + 1), at + rows, n)
        yield at, end
        at = end


def word_spans(word: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word begins and ends, given which bytes belong to words; words end with their row."""
    edge = np.empty(len(word) + 1, bool)
    edge[0] = edge[-1] = True
    np.not_equal(word[1:], word[:-1], out=edge[1:-1])
    edge[offsets] = True
    at = np.flatnonzero(edge)
    inside = word[at[:-1]]
    return at[:-1][inside], at[1:][inside]


def span_hashes(data: np.ndarray, *spans: tuple[np.ndarray, np.ndarray]) -> list[np.ndarray]:
    """For each pair of begins and ends, the hashes of the bytes between; A-Z count as a-z."""
    up, down = powers(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_byte_codes()[data] * up[: len(data)], out=total[1:])
    return [mix((total[end] - total[start]) * down[start] + (end - start).astype(np.uint64)) for start, end in spans]


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word, and how many words precede each row. Long rows are hashed a slice at a time."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    start, end = word_spans((data != 32) & ((data < 9) | (data > 13)), offsets)
    hashes, at = np.empty(len(start), np.uint64), 0
    while at < len(start):
        stop = max(at + 1, int(np.searchsorted(end, start[at] + SLICE_BYTES)))
        first = start[at]
        hashes[at:stop] = span_hashes(data[first : end[stop - 1]], (start[at:stop] - first, end[at:stop] - first))[0]
        at = stop
    return hashes, np.searchsorted(start, offsets)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes, sorted within each row, and the offsets of the rows' sets."""
    n = len(offsets) - 1
    hashes, first = word_hashes(data, offsets)
    counts = np.diff(first)
    code = np.zeros(len(hashes), np.uint64)
    for k in range(words):  # a shingle stands where its first word does
        code[: len(hashes) - k] += hashes[k:] * np.uint64(pow(int(_BASE), k + 1, 1 << 64))
    row = np.repeat(np.arange(n), counts)
    whole = np.arange(len(hashes)) + words <= first[1:][row]
    short = np.flatnonzero((counts > 0) & (counts < words))
    for k in range(1, words):  # rows of k words: one shingle of them all
        rows = short[counts[short] == k]
        at = first[rows]
        code[at] = np.uint64(k) + sum(
            (hashes[at + j] * np.uint64(pow(int(_BASE), j + 1, 1 << 64)) for j in range(k)), np.uint64(0)
        )
        whole[at] = True
    keys = (row[whole].astype(np.uint64) << np.uint64(HASH_BITS)) | (mix(code[whole]) >> np.uint64(64 - HASH_BITS))
    keys.sort()
    if len(keys):
        keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
    bounds = np.searchsorted(keys, np.arange(n + 1, dtype=np.uint64) << np.uint64(HASH_BITS))
    return keys & np.uint64((1 << HASH_BITS) - 1), bounds


def jaccard_counts(left: np.ndarray, right: np.ndarray) -> tuple[int, int]:
    """Sizes of the intersection and the union of two sorted sets."""
    both = np.concatenate([left, right])
    both.sort(kind="stable")
    shared = int(np.count_nonzero(both[1:] == both[:-1]))
    return shared, len(both) - shared
