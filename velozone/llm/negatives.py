"""Hard negatives: for an anchor and one of its positives, rows of other labels that score nearly as high.

Every vector is cut into segments, and each segment's mean and deviation are
stored with it.  The product of two means, give or take the product of two
deviations, bounds what a segment adds to an inner product.  Anchors meet all
rows in blocks; few long segments rule pairs out first, more short ones next,
and only the pairs that remain are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velozone.session import ensure_checkpoint_dir

#: Segments that a vector is cut into, coarse to fine.
SEGMENTS = (4, 16)
#: Anchors and rows that meet in one group, on average.
BLOCK = 10_000
_STRIP = 256
_VECTORS = "id long, label long, vector array<double>, mean array<double>, deviation array<double>"


def _starts(size: int, segments: int) -> np.ndarray:
    return np.unique(np.arange(segments) * size // segments)


def _summaries(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean and deviation of each segment at all levels, scaled so that their products add up to scores."""
    means, deviations = [], []
    for segments in SEGMENTS:
        starts = _starts(vectors.shape[1], segments)
        width = np.diff(np.append(starts, vectors.shape[1]))
        mean = np.add.reduceat(vectors, starts, axis=1) / np.sqrt(width)
        means.append(mean)
        deviations.append(np.sqrt(np.maximum(np.add.reduceat(vectors ** 2, starts, axis=1) - mean ** 2, 0)))
    return np.hstack(means), np.hstack(deviations)


def _lists(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(matrix.ravel()))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1 if len(column) else 1)


def summarise(rows: DataFrame, scale: int) -> DataFrame:
    """``id, label, vector, mean, deviation`` of every usable row; components become ``floor(scale * x)``.

    A row with a null id, label, vector or component, or with a component that
    is not finite, is left out.  Of rows with one id the least counts.  Short
    vectors end in zeros.
    """
    sound = F.forall("vector", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & sound)
    rows = rows.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.label", "row.vector")
    rows = rows.checkpoint()
    size = max(1, rows.agg(F.max(F.size("vector"))).first()[0] or 1)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            sizes = np.diff(lists.offsets.to_numpy())
            vectors = np.zeros((len(batch), size))
            vectors[np.arange(size) < sizes[:, None]] = np.floor(scale * lists.flatten().to_numpy())
            mean, deviation = _summaries(vectors)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), _lists(vectors), _lists(mean), _lists(deviation)],
                                             ["id", "label", "vector", "mean", "deviation"])

    return rows.mapInArrow(cut, _VECTORS)


class _Block(NamedTuple):
    id: np.ndarray
    label: np.ndarray
    vector: np.ndarray
    mean: np.ndarray
    deviation: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> _Block:
        return cls(table["id"].to_numpy(), table["label"].to_numpy(), *(_matrix(table[c]) for c in cls._fields[2:]))

    def take(self, which) -> _Block:
        return _Block(*(part[which] for part in self))


class _Best:
    """The ``k`` highest scores of each slot so far; of equal ones those with the smallest ids."""

    def __init__(self, slots: int, k: int):
        self.k, self.least = k, np.full(slots, -np.inf)
        self.slot, self.id, self.score = np.zeros(0, int), np.zeros(0, int), np.zeros(0)

    def add(self, slot: np.ndarray, ids: np.ndarray, score: np.ndarray) -> None:
        slot, ids, score = (np.concatenate(x) for x in ((self.slot, slot), (self.id, ids), (self.score, score)))
        order = np.lexsort((ids, -score, slot))
        slot = slot[order]
        place = np.arange(len(slot)) - np.searchsorted(slot, slot)
        order, full = order[place < self.k], slot[place == self.k - 1]
        self.slot, self.id, self.score = slot[place < self.k], ids[order], score[order]
        self.least[full] = score[order][np.searchsorted(self.slot, full, side="right") - 1]


def _scores(anchors: _Block, rows: _Block, same_label: bool, low: np.ndarray, high: np.ndarray) -> Iterator[tuple]:
    """Anchor index, row index and score of all pairs that score between the anchor's bounds.

    ``low`` may rise between two strips of rows.
    """
    if not len(anchors.id) or not len(rows.id):
        return
    ends = np.cumsum([len(_starts(anchors.vector.shape[1], n)) for n in SEGMENTS])
    for at in range(0, len(rows.id), _STRIP):
        a, r = anchors, rows.take(slice(at, at + _STRIP))
        i, j = np.arange(len(a.id)), np.arange(at, at + len(r.id))
        left = ((a.label[:, None] == r.label) == same_label) & (a.id[:, None] != r.id)
        for begin, end in zip([0, *ends], ends):
            middle = a.mean[:, begin:end] @ r.mean[:, begin:end].T
            give = a.deviation[:, begin:end] @ r.deviation[:, begin:end].T + 1  # 1: for rounding
            left &= (middle + give >= low[i, None]) & (middle - give <= high[i, None])
            some_a, some_r = left.any(axis=1), left.any(axis=0)
            a, i, r, j, left = a.take(some_a), i[some_a], r.take(some_r), j[some_r], left[some_a][:, some_r]
        score = a.vector @ r.vector.T
        x, y = np.nonzero(left & (score >= low[i, None]) & (score <= high[i, None]))
        yield i[x], j[y], score[x, y]


def _by_blocks(anchors: DataFrame, rows: DataFrame, n_anchors: int, n_rows: int, meet, schema: str) -> DataFrame:
    """``meet(anchors, rows)`` for every block of anchors with every block of rows."""
    many_a, many_r = -(-n_anchors // BLOCK), -(-n_rows // BLOCK)

    def numbered(frame: DataFrame, own: str, many: int, other: str, others: int) -> DataFrame:
        return frame.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(many))) \
            .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)).cast("array<long>")))

    anchors = anchors.toDF(*anchors.columns)  # Spark tells the two sides apart by column, and both stem from one table
    left = numbered(anchors, "anchor_block", many_a, "row_block", many_r).groupBy("anchor_block", "row_block")
    right = numbered(rows, "row_block", many_r, "anchor_block", many_a).groupBy("anchor_block", "row_block")
    return left.cogroup(right).applyInArrow(meet, schema)


def _top(frame: DataFrame, keys: list[str], found: str, score: str, k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.col(score).desc(), found)
    return frame.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, percent: tuple[int, int] = (50, 95),
                   scale: int = 256, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding") -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``anchors`` is a condition on ``rows``.  A score is the inner product of
    two vectors of whole numbers ``floor(scale * x)``, exact up to 2**53.  An
    anchor's ``positives`` are the best other rows of its label.  For each of
    them the ``negatives`` best rows of other labels are returned that score
    between ``percent`` of the positive's score; equal scores go by id.  A
    positive with a negative score has none.  See ``summarise`` for rows that
    take no part; other columns of ``rows`` are ignored.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    chosen = rows.where(anchors).select(F.col(id_col).cast("long").alias("id")).distinct()
    table = summarise(rows.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                                  F.col(vector_col).cast("array<double>").alias("vector")), scale).checkpoint()
    picked = table.join(chosen, "id", "left_semi")
    n_anchors, n_rows = max(1, picked.count()), max(1, table.count())

    def find_positives(anchor_table: pa.Table, row_table: pa.Table) -> pa.Table:
        a, r = _Block.of(anchor_table), _Block.of(row_table)
        best = _Best(len(a.id), positives)
        for i, j, score in _scores(a, r, True, best.least, np.full(len(a.id), np.inf)):
            best.add(i, r.id[j], score)
        return pa.table({"anchor_id": a.id[best.slot], "positive_id": best.id, "positive_score": best.score.astype(int)})

    near = _by_blocks(picked, table, n_anchors, n_rows, find_positives, "anchor_id long, positive_id long, positive_score long")
    near = _top(near, ["anchor_id"], "positive_id", "positive_score", positives).where("positive_score >= 0")
    near = near.groupBy("anchor_id").agg(F.collect_list("positive_id").alias("positive_ids"),
                                         F.collect_list("positive_score").alias("positive_scores"))
    least, most = percent

    def find_negatives(anchor_table: pa.Table, row_table: pa.Table) -> pa.Table:
        a, r = _Block.of(anchor_table.select(_Block._fields)), _Block.of(row_table)
        lists = anchor_table["positive_scores"].combine_chunks()
        place = np.arange(positives) < np.diff(lists.offsets.to_numpy())[:, None]
        positive, ids = np.zeros(place.shape, int), np.zeros(place.shape, int)
        positive[place] = lists.flatten().to_numpy()
        ids[place] = anchor_table["positive_ids"].combine_chunks().flatten().to_numpy()
        low = np.where(place, -(-least * positive // 100), np.inf)
        high = np.where(place, most * positive // 100, -np.inf)
        best, bound = _Best(place.size, negatives), low.min(axis=1)
        for i, j, score in _scores(a, r, False, bound, high.max(axis=1)):
            for k in range(positives):
                fits = (score >= low[i, k]) & (score <= high[i, k])
                best.add(i[fits] * positives + k, r.id[j[fits]], score[fits])
            bound[:] = np.maximum(low, best.least.reshape(low.shape)).min(axis=1)
        return pa.table({"anchor_id": a.id[best.slot // positives], "positive_id": ids.ravel()[best.slot],
                         "positive_score": positive.ravel()[best.slot], "negative_id": best.id, "negative_score": best.score.astype(int)})

    found = _by_blocks(picked.join(near, picked["id"] == near["anchor_id"]).drop("anchor_id"), table, n_anchors, n_rows, find_negatives,
                       "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return _top(found, ["anchor_id", "positive_id"], "negative_id", "negative_score", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
