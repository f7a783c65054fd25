"""Suffix arrays of word codes, and an FM-index over them.

Codes are positive; a 0 ends a sequence, so no match runs past it.
"""

from __future__ import annotations

import numpy as np


def _order(key: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ascending order of ``key`` (below ``2**bits``), and the keys in that order."""
    index_bits = max(1, int(len(key)).bit_length())
    if bits + index_bits <= 63:  # a plain sort of key and position in one number is the fastest
        both = np.sort((key << index_bits) | np.arange(len(key)))
        return both & ((1 << index_bits) - 1), both >> index_bits
    order = np.argsort(key, kind="stable")
    return order, key[order]


def suffix_array(codes: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of all suffixes, sorted by their first ``depth`` words or more.

    Each round doubles the number of words the order looks at.  A suffix ends
    before the next 0.
    """
    at = np.flatnonzero(codes)
    rank = np.zeros(len(codes) + 1, np.int64)
    rank[:-1] = codes
    seen, order = 1, at
    bits = int(codes.max(initial=0)).bit_length()
    while len(at):
        done = seen >= depth
        key = rank[at] if done else (rank[at] << bits) | rank[np.minimum(at + seen, len(codes))]
        by, keys = _order(key, bits if done else 2 * bits)
        order = at[by]
        if done:
            break
        ranks = np.cumsum(np.r_[True, keys[1:] != keys[:-1]])
        rank[order] = ranks
        bits, seen = int(ranks[-1]).bit_length(), 2 * seen
        if seen >= depth or ranks[-1] == len(at):
            break
    return order


class BitRanks:
    """Packed bits that count the ones before any position."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.concatenate([packed, np.zeros(16 - len(packed) % 8, np.uint8)]).view("<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)]).astype(np.int32)
        self.zeros = len(bits) - int(self.before[-1])

    def ones(self, end: np.ndarray) -> np.ndarray:
        block = end >> 6
        below = (np.uint64(1) << (end & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[block] + np.bitwise_count(self.words[block] & below)


class WaveletTree:
    """A sequence of codes, kept as one row of packed bits for each bit of a code."""

    def __init__(self, codes: np.ndarray, size: int):
        self.levels, self.depth = [], max(1, int(size).bit_length())
        for level in reversed(range(self.depth)):
            bits = (codes >> level) & 1 == 1
            self.levels.append(BitRanks(bits))
            codes = np.concatenate([codes[~bits], codes[bits]])
        self.first = self._down(np.arange(size + 1), np.zeros(size + 1, np.int64))

    def _down(self, code: np.ndarray, end: np.ndarray) -> np.ndarray:
        for level, bits in zip(reversed(range(self.depth)), self.levels):
            ones = bits.ones(end)
            end = np.where((code >> level) & 1 == 1, bits.zeros + ones, end - ones)
        return end

    def count(self, code: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often ``code`` occurs before position ``end``."""
        return self._down(code, end) - self.first[code]


class FMIndex:
    """Full-text index of word sequences for searches of up to ``depth`` words.

    It keeps the words that precede the sorted suffixes in a wavelet tree, the
    number of smaller suffixes of each word, and where runs of suffixes begin
    that share ``depth`` words.  The text and the suffix array are let go.
    """

    def __init__(self, codes: np.ndarray, depth: int, values: np.ndarray):
        """``values``: a number for each position; a search returns the least of a run."""
        size = int(codes.max(initial=0))
        order = suffix_array(codes, depth)
        ended = np.concatenate([codes, [0]])
        self.preceding = WaveletTree(np.where(order > 0, codes[order - 1], 0), size)
        smaller = np.concatenate([[0], np.cumsum(np.bincount(codes[order], minlength=size + 1))])[:-1]
        last_words = np.bincount(codes[order[ended[order + 1] == 0]], minlength=size + 1)
        self.begin = smaller
        self.smaller = smaller + last_words  # a last word's suffix has no longer one to come from
        new = np.zeros(len(order), bool)
        new[:1] = True
        live = np.ones(max(0, len(order) - 1), bool)
        for k in range(depth):  # equal so far, and neither has ended
            a, b = ended[np.minimum(order[1:] + k, len(codes))], ended[np.minimum(order[:-1] + k, len(codes))]
            new[1:] |= live & (a != b)
            live &= (a == b) & (a != 0)
        begins = np.flatnonzero(new)
        self.run = np.cumsum(new) - 1
        self.run_begin = begins
        self.run_least = np.minimum.reduceat(values[order], begins) if len(begins) else values[:0]

    def extend(self, row: np.ndarray, code: np.ndarray) -> np.ndarray:
        """First suffix that starts with ``code`` and goes on as the suffixes from ``row`` on do."""
        return self.smaller[code] + self.preceding.count(code, row)
