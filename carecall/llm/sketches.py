"""HyperMinHash sketches: one small register per hash bucket.

The top bits of a shingle's hash choose its bucket; the register keeps the
smallest remaining value as a leading-zero count and the bits after the leading
one, 16 bits in all. Four registers fill 64 bits and serve as one band key.
"""

from __future__ import annotations

from functools import cache

import numpy as np

from carecall.llm.shingles import HASH_BITS

REGISTERS = 128
PER_BAND = 4
MANTISSA_BITS = 10
_BUCKET_SHIFT = np.uint64(HASH_BITS - REGISTERS.bit_length() + 1)
_REST = np.uint64((1 << int(_BUCKET_SHIFT)) - 1)


@cache
def _detours() -> np.ndarray:
    """For each bucket, the order in which an empty one looks at the others."""
    rng = np.random.default_rng(7)
    return np.array([rng.permutation(REGISTERS) for _ in range(REGISTERS)])


def registers(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Registers of each row's sorted set, rows x 128 of uint16; zeros for an empty set.

    An empty bucket copies the first filled one on its own fixed tour of the buckets, so short texts
    still agree in each register with the probability of their Jaccard similarity.
    """
    n = len(bounds) - 1
    out = np.zeros((n, REGISTERS), np.uint16)
    filled = np.zeros((n, REGISTERS), bool)
    row = np.repeat(np.arange(n), np.diff(bounds))
    bucket = (values >> _BUCKET_SHIFT).astype(np.int64)
    place = row * REGISTERS + bucket
    first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]])) if len(place) else place
    rest = ((values[first] & _REST) + np.uint64(1)).astype(np.float64).view(np.uint64)
    # a float's exponent is the position of the leading one, its mantissa the bits after it
    code = (rest >> np.uint64(52 - MANTISSA_BITS)) - np.uint64(1023 << MANTISSA_BITS)
    out.reshape(-1)[place[first]] = code.astype(np.uint16)
    filled.reshape(-1)[place[first]] = True
    rows, cols = np.nonzero(~filled & filled.any(axis=1)[:, None])
    for turn in range(REGISTERS):
        if not len(rows):
            break
        source = _detours()[cols, turn]
        hit = filled[rows, source]
        out[rows[hit], cols[hit]] = out[rows[hit], source[hit]]
        rows, cols = rows[~hit], cols[~hit]
    return out


@cache
def _cell_odds(size_class: int) -> np.ndarray:
    """How likely the smallest value of 2^(class/2) random hashes in 128 buckets lands in each register code."""
    load = 2.0 ** (size_class / 2) / REGISTERS
    top = float(1 << int(_BUCKET_SHIFT))
    exponent = np.arange(int(_BUCKET_SHIFT) + 1)[:, None]
    edges = 2.0**exponent * (1 + np.arange(1 << MANTISSA_BITS) / (1 << MANTISSA_BITS))
    below = -np.expm1(-load * np.append(edges.reshape(-1), 2 * edges[-1, 0]) / top)
    odds = np.diff(np.minimum(below, 1))
    return odds / odds.sum()


@cache
def _chance(class_a: int, class_b: int) -> float:
    return float(_cell_odds(class_a) @ _cell_odds(class_b))


def estimate_jaccard(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Estimated similarity of row pairs, less the agreement expected of unrelated sets of these sizes."""
    agree = (a == b).mean(axis=1)
    classes = [np.rint(2 * np.log2(np.maximum(n, 1))).astype(int) for n in (n_a, n_b)]
    pairs, at = np.unique(np.stack(classes), axis=1, return_inverse=True)
    chance = np.array([_chance(int(x), int(y)) for x, y in pairs.T])[at.reshape(-1)]
    return np.maximum(0, (agree - chance) / (1 - chance))
