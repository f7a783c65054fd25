"""Hard negatives against a search over all pairs."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from velozone.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id string, mean double"


def brute_force(rows, every=5, k=5, n=3):
    kept = {}
    for vec_id, vector, label, *_ in rows:
        if None in (vec_id, vector, label) or any(x is None or not math.isfinite(x) for x in vector):
            continue
        kept[vec_id] = min(kept.get(vec_id, (label, vector)), (label, vector))
    whole = {i: (label, [math.floor(256 * float(np.float32(x))) for x in v]) for i, (label, v) in kept.items()}
    out = set()
    for a, (label, v) in whole.items():
        if a % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, (other, w) in whole.items() if i != a)
        for p, positive, _ in [s for s in scored if s[2] == label][:k]:
            fit = [s for s in scored if s[2] != label and 50 * -p <= 100 * -s[0] <= 95 * -p][:n]
            out |= {(a, positive, rank, i, -p, -s) for rank, (s, i, _) in enumerate(fit, 1)}
    return out


def found(df):
    return [tuple(r) for r in df.collect()]


@pytest.mark.parametrize("block", [10_000, 40])
def test_same_as_all_pairs(frame, monkeypatch, block):
    monkeypatch.setattr(negatives, "BLOCK", block)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 20))
    rows = [(i, [float(x) for x in centres[i % 6] / 4 + rng.normal(size=20) / 8], int(rng.integers(3)), "x", 0.5) for i in range(150)]
    rows += [(200 + i, rows[5][1], i % 3, "x", 0.5) for i in range(40)]  # copies tie
    rows += [(300, None, 1, "x", 0.5), (301, rows[0][1], None, "x", 0.5), (305, [1.0, None], 1, "x", 0.5), (None, rows[0][1], 1, None, None),
             (310, [math.nan] * 20, 1, "x", 0.5), (315, [math.inf] * 20, 1, "x", 0.5), (320, [], 1, "x", 0.5), (325, [0.5], 1, "x", 0.5)]
    rows += [rows[10], (rows[15][0], rows[3][1], 2, "x", 0.5)]  # a repeated row, and an id with two vectors
    got = found(negatives.hard_negatives(frame(rows, SCHEMA), F.col("vec_id") % 5 == 0))
    assert len(got) == len(set(got)) > 100
    assert set(got) == brute_force(rows)


def test_no_rows_and_no_anchors(frame):
    assert found(negatives.hard_negatives(frame([], SCHEMA), F.col("vec_id") % 5 == 0)) == []
    assert found(negatives.hard_negatives(frame([(1, [0.5], 1, "x", 0.5)], SCHEMA), F.col("vec_id") % 5 == 0)) == []


def test_bounds_hold():
    rng = np.random.default_rng(4)
    a, b = np.floor(rng.normal(size=(2, 30, 21)) * 99)
    (mean_a, dev_a), (mean_b, dev_b) = negatives._summaries(a), negatives._summaries(b)
    for part in (slice(0, 4), slice(4, None)):
        gap = np.abs(a @ b.T - mean_a[:, part] @ mean_b[:, part].T)
        assert (gap <= dev_a[:, part] @ dev_b[:, part].T + 1e-6).all()
