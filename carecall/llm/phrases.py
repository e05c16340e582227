"""Prefix-free parsing of bytes: a rolling hash picks trigger strings that cut texts into phrases.

Every window of ``window`` bytes contains a trigger, the ``TRIGGER``-byte string with the smallest hash in
it (the last one if several tie). The choice depends on the window's bytes alone, so equal windows have
equal triggers at equal places wherever they stand.
"""

from __future__ import annotations

import numpy as np

from carecall.llm.shingles import mix, powers

TRIGGER = 32
_SALT = np.uint64(0xD6E8FEB86659FD93)


class RollingHash:
    """Hashes of any substring of ``data`` from one pass over it."""

    def __init__(self, data: np.ndarray):
        codes = mix(np.arange(1, 257, dtype=np.uint64) * _SALT)
        up, self.down = powers(len(data) + 1)
        self.total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(codes[data] * up[: len(data)], out=self.total[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.total[end] - self.total[start]) * self.down[start])

    def every(self, size: int) -> np.ndarray:
        """The hash of each substring of ``size`` bytes."""
        n = max(0, len(self.total) - size)
        return mix((self.total[size:] - self.total[:n]) * self.down[:n])


def last_minima(values: np.ndarray, width: int) -> np.ndarray:
    """For each run of ``width`` values, the position of its smallest; the last one on ties."""
    n = len(values) - width + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    # the low half holds the distance from the end, so that one minimum gives value and place
    bits = np.uint64(32)
    back = np.arange(len(values), 0, -1).astype(np.uint64)
    keys = ((values >> bits) << bits) | back
    pad = -len(keys) % width
    keys = np.concatenate([keys, np.full(pad, np.iinfo(np.uint64).max)]).reshape(-1, width)
    ahead = np.minimum.accumulate(keys, axis=1).reshape(-1)
    behind = np.minimum.accumulate(keys[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    lowest = np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])
    return len(values) - (lowest & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)


def suffix_ranks(data: np.ndarray, size: int) -> np.ndarray:
    """The place of every suffix among all in sorted order, by its first ``size`` bytes; equal strings share a place.

    Ranks of short strings are joined into ranks of strings twice as long, as in building a suffix array by doubling.
    """
    if len(data) < size:
        return np.zeros(0, np.int64)
    width, ends = min(size, 8), len(data) - min(size, 8) + 1
    key = np.zeros(ends, np.uint64)
    for k in range(width):
        key = (key << np.uint64(8)) | data[k : k + ends]
    while True:
        ranks = np.unique(key, return_inverse=True)[1]
        if width == size:
            return ranks
        step = min(width, size - width)
        key = (ranks[: len(ranks) - step].astype(np.uint64) << np.uint64(32)) | ranks[step:].astype(np.uint64)
        width += step
