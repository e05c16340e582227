"""Canonical length-limited Huffman codes over integer symbols, with NumPy throughout.

Codes go into a stream of 32-bit words, most significant bit first. The start of every block of
``BLOCK`` symbols is noted as a bit offset, so blocks decode independently: the decoder takes one
symbol of every block at a time, each by one look into a table of all code prefixes.
"""

from __future__ import annotations

import numpy as np

LONGEST = 20
BLOCK = 512


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Length of each symbol's code, at most ``longest`` bits and 0 where the count is 0 (package-merge)."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    used = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[used].astype(np.float64)
    merged, levels = leaves, []
    is_leaf = np.ones(len(leaves), bool)
    for _ in range(longest - 1):
        levels.append(is_leaf)
        pairs = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([leaves, pairs])
        order = np.argsort(both, kind="stable")
        merged, is_leaf = both[order], order < len(leaves)
    take = 2 * len(leaves) - 2  # cheapest items of the last level; their packages tell what to take below
    for kind in [is_leaf, *reversed(levels)]:
        chosen = int(np.count_nonzero(kind[:take]))
        lengths[used[:chosen]] += 1
        take = 2 * (take - chosen)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes by length, then symbol: each is the one before plus one, lengthened as needed."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    longest = int(lengths.max(initial=1))
    steps = np.int64(1) << (longest - lengths[order].astype(np.int64))
    codes = np.zeros(len(lengths), np.uint64)
    codes[order] = ((np.cumsum(steps) - steps) >> (longest - lengths[order].astype(np.int64))).astype(np.uint64)
    return codes


def decoding_table(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """For each prefix of the longest code's length: its first symbol and that symbol's code length."""
    longest = int(lengths.max(initial=1))
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    room = 1 << (longest - lengths[order].astype(np.int64))
    symbols = np.zeros(1 << longest, np.uint32)
    filled = np.repeat(order, room)
    symbols[: len(filled)] = filled
    return symbols, lengths[symbols], longest


def encode(symbols: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The bit stream, and the bit offset of every block."""
    size = lengths[symbols].astype(np.int64)
    at = np.cumsum(size) - size
    if not len(symbols):
        return b"", at
    # a code never reaches past the word after the one it begins in
    wide = codes[symbols] << (64 - size - (at & 31)).astype(np.uint64)
    word = at >> 5
    first = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
    wide = np.bitwise_or.reduceat(wide, first)
    out = np.zeros(int(word[-1]) + 2, np.uint64)
    out[word[first]] = wide >> np.uint64(32)
    out[word[first] + 1] |= wide & np.uint64(0xFFFFFFFF)
    return out.astype(">u4").tobytes(), at[::BLOCK]


def decode(stream: bytes | memoryview, starts: np.ndarray, n: int, table: tuple[np.ndarray, np.ndarray, int]) -> np.ndarray:
    """The ``n`` symbols of a stream whose blocks begin at the bit offsets ``starts``."""
    if not n:
        return np.zeros(0, np.uint32)
    symbols, lengths, longest = table
    words = np.frombuffer(stream, ">u4").astype(np.uint64)
    words = np.concatenate([words, np.zeros(2, np.uint64)])
    pairs = (words[:-1] << np.uint64(32)) | words[1:]
    at = starts.astype(np.int64)
    out = np.empty((BLOCK, len(at)), np.uint32)
    for k in range(BLOCK):
        if k == n - (len(at) - 1) * BLOCK:  # the last block is shorter
            at = at[:-1]
        prefix = (pairs[at >> 5] << (at & 31).astype(np.uint64)) >> np.uint64(64 - longest)
        out[k, : len(at)] = symbols[prefix]
        at = at + lengths[prefix]
    return out.T.reshape(-1)[:n]
