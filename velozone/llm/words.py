"""Words of whole text columns as numpy arrays: positions, lengths and 64-bit hashes.

The functions work on one Arrow batch inside a task.  Words are runs of bytes
of a given class, so the text is never decoded, and a word is known by a
64-bit hash of its bytes.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

_BYTES = np.arange(256)
#: Bytes that are no ASCII white space (space, tab to carriage return).
NOT_SPACE = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
#: Digits, ASCII letters and every byte of a non-ASCII character.
ALPHANUMERIC = (((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES >= 0x41) & (_BYTES <= 0x5A))
                | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0x80))
_LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES).astype(np.uint8)
_MASKS = np.array([(1 << (8 * k)) - 1 for k in range(9)], np.uint64)
_M1, _M2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


class Words(NamedTuple):
    """Words of consecutive texts. ``first[d]:first[d + 1]`` are the words of text ``d``."""

    data: np.ndarray      # UTF-8 bytes of all texts, one after another
    start: np.ndarray     # first byte of each word
    length: np.ndarray    # bytes of each word
    hash: np.ndarray      # uint64 of each word
    first: np.ndarray     # index of each text's first word, and the number of words


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole value."""
    h = (h ^ (h >> np.uint64(32))) * _M1
    h = (h ^ (h >> np.uint64(29))) * _M2
    return h ^ (h >> np.uint64(32))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and each text's offset; a null is an empty text."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def split_words(column: pa.Array, word_bytes: np.ndarray, lower: bool = False) -> Words:
    """Words of every text of ``column``: maximal runs of bytes of the class ``word_bytes``."""
    data, offsets = text_bytes(column)
    if lower:
        data = _LOWER[data]
    inside = word_bytes[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]  # texts touch here
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    start = np.flatnonzero(begins)
    length = np.flatnonzero(ends) + 1 - start
    return Words(data, start, length, _hashes(data, start, length), np.searchsorted(start, offsets))


def _hashes(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Hash of each word, taking eight of its bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray((len(data) + 1,), "<u8", padded.data, strides=(1,))
    h = mix(eight[start] & _MASKS[np.minimum(length, 8)] ^ length.astype(np.uint64) * _M2)
    more, at = np.flatnonzero(length > 8), 8
    while len(more):
        left = length[more] - at
        h[more] = mix(h[more] ^ (eight[start[more] + at] & _MASKS[np.minimum(left, 8)]) * _M1)
        more, at = more[left > 8], at + 8
    return h


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words, also of runs that span two texts."""
    n = max(0, len(hashes) - size + 1)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = (total ^ hashes[k:k + n]) * _M1
        total ^= total >> np.uint64(31)
    return total


def join_words(words: Words, kept: np.ndarray | None = None, own_space: bool = False) -> pa.Array:
    """Each text's words, or those flagged in ``kept``, joined by one space.

    With ``own_space`` a word keeps the white space that followed it instead.
    """
    at = np.arange(len(words.start)) if kept is None else np.flatnonzero(kept)
    first = np.searchsorted(at, words.first)
    last = np.zeros(len(at), bool)
    last[first[1:][first[1:] > first[:-1]] - 1] = True
    data = np.append(words.data, np.uint8(0x20))
    end = words.start[at] + words.length[at]
    if own_space:
        size = np.where(last, words.length[at], np.append(words.start, 0)[at + 1] - words.start[at])
    else:
        size = words.length[at] + ~last  # a word and the space that follows it, if another word does
        data[end[~last]] = 0x20
    change = np.zeros(len(data) + 1, np.int8)
    change[words.start[at]] += 1
    change[words.start[at] + size] -= 1
    ends = np.concatenate([[0], np.cumsum(size)])[first]
    return pa.Array.from_buffers(pa.string(), len(words.first) - 1, [
        None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data[np.cumsum(change[:-1], dtype=np.int8) > 0])])
