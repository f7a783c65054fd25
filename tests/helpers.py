"""Comparison helpers shared by the tests."""

from __future__ import annotations

import math
from datetime import date

import duckdb
import numpy as np
import pandas as pd

TABLES = ["taxi_point_rows", "taxi_zone_rows", "fhv_pickup_rows", "bike_rides", "trip_file_lines",
          "zone_shapes", "search_responses", "venue_directory"]


def duck(tables_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _clean(v):
    if v is None or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return None
    return pd.Timestamp(v) if isinstance(v, date) else v


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rtol: float = 1e-9, atol: float = 1e-9):
    """Equal as bags of rows, floats within tolerance; column order from ``actual``."""
    cols = list(actual.columns)
    expected = expected[cols]
    assert len(actual) == len(expected), f"{len(actual)} rows vs {len(expected)}"
    a = actual.sort_values(cols, na_position="first").reset_index(drop=True)
    e = expected.sort_values(cols, na_position="first").reset_index(drop=True)
    for c in cols:
        x, y = a[c], e[c]
        if pd.api.types.is_float_dtype(x) or pd.api.types.is_float_dtype(y):
            ok = np.isclose(pd.to_numeric(x), pd.to_numeric(y), rtol=rtol, atol=atol, equal_nan=True)
        else:
            ok = np.array([_clean(p) == _clean(q) for p, q in zip(x, y)])
        assert ok.all(), f"column {c} differs at row {int(np.argmin(ok))}: {x[int(np.argmin(ok))]!r} vs {y[int(np.argmin(ok))]!r}"


def crossing_inside(px, py, geometry):
    """Brute force: strict interior test of points against a nested geometry (list of parts)."""
    px = np.asarray(px, float)
    py = np.asarray(py, float)
    inside = np.zeros(len(px), bool)
    touch = np.zeros(len(px), bool)
    for part in geometry:
        parity = np.zeros(len(px), bool)
        for ring in part:
            xs = [v["x"] for v in ring]
            ys = [v["y"] for v in ring]
            for i in range(len(xs) - 1):
                x1, y1, x2, y2 = xs[i], ys[i], xs[i + 1], ys[i + 1]
                cross = (x2 - x1) * (py - y1) - (px - x1) * (y2 - y1)
                straddle = (y1 > py) != (y2 > py)
                parity ^= straddle & ((cross > 0) == (y2 > y1))
                touch |= ((cross == 0) & (px >= min(x1, x2)) & (px <= max(x1, x2))
                          & (py >= min(y1, y2)) & (py <= max(y1, y2)))
        inside |= parity
    return inside & ~touch
