"""Document fingerprints by locally consistent parsing.

A text is cut into phrases, the phrases into phrases of phrases, and so on.
Where a cut falls depends only on a few symbols around it: deterministic coin
tossing turns neighbouring symbols into small labels that differ, and a phrase
begins at each local maximum of the labels.  A phrase is named by a hash of its
symbols.  Equal passages therefore get equal names inside, wherever in a text
they stand; only the names at their edges depend on what surrounds them.  The
fingerprint is a min-hash sketch of the names on the higher levels.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velozone.llm.words import mix, text_bytes
from velozone.session import new_run_dir

#: Levels of phrases that make up the fingerprint: phrases of some 6 and some 16 bytes.
LEVELS = (2, 3)
#: Bytes of a fingerprint.
SIZE = 128
_BATCH = 1 << 20
_K = np.uint64(0x9E3779B97F4A7C15)
_FACTORS = mix(np.arange(1, SIZE + 1, dtype=np.uint64) * _K) | np.uint64(1)
_SYMBOLS = mix(np.arange(1, 257, dtype=np.uint64) * _K)
_MEASURES = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
             "near_edited double, near_next double")


def _toss(before: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Twice the position of the lowest bit in which a symbol differs from the one before it, plus that bit."""
    differ = before ^ symbols
    place = np.bitwise_count((differ & -differ) - np.array(1, differ.dtype))
    return 2 * place + ((symbols >> place.astype(symbols.dtype)) & np.array(1, symbols.dtype)).astype(np.uint8)


#: The toss of two labels below 128.
_TOSS = _toss(*np.meshgrid(np.arange(128, dtype=np.uint8), np.arange(128, dtype=np.uint8), indexing="ij"))


def _before(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The value before each one; the first of a text is compared with itself, one bit changed."""
    out = np.roll(values, 1)
    out[first] = values[first] ^ np.array(1, values.dtype)
    return out


def _join_runs(symbols: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each run of one symbol as a single symbol, so that neighbours differ."""
    new = symbols != np.roll(symbols, 1)
    new[first[:-1][first[:-1] < first[1:]]] = True
    if new.all():
        return symbols, first
    start = np.flatnonzero(new)
    length = np.diff(np.append(start, len(symbols))).astype(np.uint64)
    return np.where(length > 1, mix(symbols[start] + length * _K), symbols[start]), np.searchsorted(start, first)


def next_level(symbols: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the phrases of all texts; ``first[d]:first[d + 1]`` are those of text ``d``."""
    if not len(symbols):
        return symbols, first
    symbols, first = _join_runs(symbols, first)
    starts = first[:-1][first[:-1] < first[1:]]
    labels = _toss(_before(symbols, starts), symbols)
    for _ in range(2):
        labels = _TOSS[_before(labels, starts), labels]
    peak = np.zeros(len(labels), bool)
    peak[1:-1] = (labels[1:-1] > labels[:-2]) & (labels[1:-1] > labels[2:])
    peak[np.append(starts[1:], len(labels)) - 1] = False  # no phrase starts at a text's last symbol
    peak[starts] = True
    phrase = np.flatnonzero(peak)
    place = np.arange(len(symbols)) - np.repeat(phrase, np.diff(np.append(phrase, len(symbols))))
    return mix(np.add.reduceat(mix(symbols + place.astype(np.uint64) * _K), phrase)), np.searchsorted(phrase, first)


def fingerprints(column: pa.Array) -> np.ndarray:
    """One row of ``SIZE`` bytes for each text; zeros for an empty one."""
    data, first = text_bytes(column)
    symbols = _SYMBOLS[data]
    least = np.full((SIZE, len(column)), np.iinfo(np.uint64).max)
    for level in range(1, max(LEVELS) + 1):
        symbols, first = next_level(symbols, first)
        some = first[:-1] < first[1:]
        if level in LEVELS and some.any():
            for k, factor in enumerate(_FACTORS):
                least[k, some] = np.minimum(least[k, some], np.minimum.reduceat(symbols * factor, first[:-1][some]))
    return np.where(first[:-1] < first[1:], mix(least) & np.uint64(0xFF), 0).astype(np.uint8).T


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated share of common phrases of fingerprints, row by row, less what chance adds."""
    return np.maximum(((a == b).mean(axis=1) - 1 / 256) / (1 - 1 / 256), 0)


class _Texts(NamedTuple):
    ids: list
    texts: list[str]
    prints: np.ndarray

    @classmethod
    def of(cls, ids: pa.Array, texts: pa.Array) -> _Texts:
        return cls(ids.to_pylist(), texts.fill_null("").to_pylist(), fingerprints(texts))

    def part(self, which: slice) -> _Texts:
        return _Texts(*(x[which] for x in self))

    def __add__(self, other: _Texts) -> _Texts:
        return _Texts(self.ids + other.ids, self.texts + other.texts, np.concatenate([self.prints, other.prints]))


def _measures(texts: _Texts, following: _Texts) -> list[pa.Array]:
    """Columns of ``_MEASURES`` for texts and those that follow them."""
    third = [len(t) // 3 for t in texts.texts]
    edited = [t[:len(t) - n] + f[:n] for t, f, n in zip(texts.texts, following.texts, third)]
    prints = fingerprints(pa.array(edited, pa.large_string()))
    return [pa.array(texts.ids, pa.int64()), pa.array([len(t) for t in texts.texts], pa.int64()),
            pa.array([sha256(e.encode()).hexdigest() for e in edited], pa.string()),
            pa.array([p.tobytes().hex() for p in texts.prints], pa.string()), pa.array([p.tobytes().hex() for p in prints], pa.string()),
            pa.array(likeness(texts.prints, prints), pa.float64()), pa.array(likeness(texts.prints, following.prints), pa.float64())]


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in parts of about ``_BATCH`` bytes of text."""
    part = text_bytes(batch.column(1))[1][:-1] // _BATCH
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(batch)]
    return (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a)


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Measures of every row with the next one, and the text of the first and the last row of the partition."""
    part, held, names = TaskContext.get().partitionId(), None, ["part", "edge", *(c.split()[0] for c in _MEASURES.split(", ")), "text"]

    def edge(kind: str, row: _Texts) -> pa.RecordBatch:
        values = [part, kind, row.ids[0], *[None] * 6, row.texts[0]]
        types = [pa.int32(), pa.string(), pa.int64(), pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2, pa.string()]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], names)

    for batch in batches:
        for rows in _slices(batch):
            texts = _Texts.of(rows.column(0), rows.column(1))
            if held is None:
                yield edge("first", texts)
            else:
                texts = held + texts
            n = len(texts.ids) - 1
            held = texts.part(slice(n, None))
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(pa.scalar(part, pa.int32()), n), pa.nulls(n, pa.string()),
                 *_measures(texts.part(slice(0, n)), texts.part(slice(1, None))), pa.nulls(n, pa.string())], names)
    if held is not None:
        yield edge("last", held)


def _compare_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in _slices(batch):
            columns = _measures(_Texts.of(rows.column(0), rows.column(1)), _Texts.of(rows.column(0), rows.column(2)))
            yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in _MEASURES.split(", ")])


def compare_with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of every text and of an edited copy, and how near they and the next text's are.

    Returns ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next`` for every row of ``docs``.  The next text has the
    next smaller id; after the smallest comes the largest.  Rows with one id
    go by text; null ids come last.  The edited copy ends in the first
    characters of the next text instead of its own last third.  A null text is
    empty.  Nearness runs from 0 to 1 and is 1 for equal texts.

    Texts are sorted by id over the partitions.  Only the first and the last
    text of each partition meet in a second step.
    """
    folder = new_run_dir(docs.sparkSession, "fingerprints")
    order = [F.col("doc_id").desc(), F.col("text").desc()]
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    docs.repartitionByRange(F.col("doc_id").desc()).sortWithinPartitions(*order).mapInArrow(
        _compare_neighbours, f"part int, edge string, {_MEASURES}, text string").write.parquet(folder)
    found = docs.sparkSession.read.parquet(folder)

    first = found.where("edge = 'first'").select(F.col("part").alias("next_part"), F.col("text").alias("next_text"))
    parts = found.where("edge = 'last'").select("part")  # one row for each partition
    following = parts.select("part", F.coalesce(F.lead("part").over(Window.orderBy("part")),
                                                F.min("part").over(Window.partitionBy())).alias("next_part"))
    last = found.where("edge = 'last'").select("part", "doc_id", "text").join(following, "part").join(first, "next_part")
    return found.where("edge IS NULL").drop("part", "edge", "text").unionByName(
        last.select("doc_id", "text", "next_text").mapInArrow(_compare_pairs, _MEASURES))
