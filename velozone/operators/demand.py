"""Taxi demand compared with what one would expect: over time, among neighbours, and between zones.

Trips are summed by Spark.  What then remains is one series a zone, or one
number for each zone or pair of zones; its size is set by the zone map and
does not grow with the trips, so a single group may hold it.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def level_breaks(values: np.ndarray, shortest: int, penalty: float) -> list[int]:
    """Where to cut ``values`` into levels so that squared differences from their means plus ``penalty`` a cut are least.

    Every level has at least ``shortest`` values.  Of equal costs, the fewest
    cuts win, then the earliest.
    """
    x = values - values.mean()
    sums, squares = (np.concatenate([[0], np.cumsum(v)]) for v in (x, x * x))
    best: list[tuple[float, int, list[int]] | None] = [(0.0, 0, [])] + [None] * len(x)
    for end in range(shortest, len(x) + 1):
        for start in [0, *range(shortest, end - shortest + 1)]:
            if best[start] is not None:
                spread = max(0.0, squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start))
                cuts = best[start][2] + [start] * (start > 0)
                option = (round(best[start][0] + spread + penalty * (start > 0), 9), len(cuts), cuts)  # 9: past rounding errors
                best[end] = min(best[end] or option, option)
    return best[-1][2] if best[-1] else []


def demand_breaks(taxi_zone_months: DataFrame, shortest: int = 6) -> DataFrame:
    """``zone_id, month, visits_before, visits_after``: months in which a zone's visits moved to a lasting new level.

    Levels are sought in the logarithm of monthly visits, months without
    visits included.  A break must explain more than three times what the
    ups and downs from month to month would.
    """
    months = taxi_zone_months.where("month RLIKE '^[0-9]{4}-(0[1-9]|1[0-2])$'")
    whole = Window.partitionBy()  # a row for each zone and month, however many trips there are
    months = months.withColumns({"first": F.min("month").over(whole), "last": F.max("month").over(whole)})

    def find(zone: pd.DataFrame) -> pd.DataFrame:
        calendar = pd.period_range(zone["first"].iloc[0], zone["last"].iloc[0], freq="M").strftime("%Y-%m")
        zone = zone.set_index("month").reindex(calendar).rename_axis("month").reset_index().fillna({"visits": 0, "zone_id": zone.zone_id.iloc[0]})
        visits, logs = zone.visits.to_numpy(float), np.log1p(zone.visits.to_numpy(float))
        noise = np.mean(np.diff(logs) ** 2) / 2 if len(logs) > 1 else 0.0
        cuts = level_breaks(logs, shortest, 3 * noise * np.log(len(logs)))
        means = [level.mean() for level in np.split(visits, cuts)]
        return pd.DataFrame({"zone_id": zone.zone_id.iloc[0], "month": zone.month.to_numpy()[cuts],
                             "visits_before": means[:-1], "visits_after": means[1:]})

    return months.groupBy("zone_id").applyInPandas(find, "zone_id int, month string, visits_before double, visits_after double")


def chance_of_sums(values: np.ndarray, size: np.ndarray, sums: np.ndarray, draws: int, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """For each place, how often as many other places drawn at random sum to ``sums`` or more, and to that or less."""
    orders = np.random.default_rng(seed).permuted(np.tile(np.arange(len(values)), (draws, 1)), axis=1)
    totals = np.concatenate([np.zeros((draws, 1), values.dtype), np.cumsum(values[orders], axis=1)], axis=1)
    rank = np.argsort(orders, axis=1)
    high, low = np.full(len(values), np.nan), np.full(len(values), np.nan)
    for i in np.flatnonzero(size):
        itself = rank[:, i] < size[i]  # then the next in order takes its place
        drawn = np.where(itself, totals[:, min(size[i] + 1, len(values))] - values[i], totals[:, size[i]])
        high[i], low[i] = (drawn >= sums[i]).mean(), (drawn <= sums[i]).mean()
    return high, low


def demand_hot_spots(zone_ids: DataFrame, taxi_zone_months: DataFrame, neighbours: DataFrame, draws: int = 20_000) -> DataFrame:
    """How a zone's neighbours compare in demand with as many zones drawn at random.

    ``neighbours`` has each pair once as ``zone_a, zone_b``.  Returns
    ``zone_id, taxi_visits, neighbours, neighbour_visits, p_high, p_low``:
    the shares of draws with at least, and with at most, the neighbours'
    visits.  A small ``p_high`` marks a hot spot, a small ``p_low`` a cold
    one.  Both are null for a zone without neighbours.
    """
    totals = taxi_zone_months.groupBy("zone_id").agg(F.sum("visits").alias("visits"))
    zones = zone_ids.select("zone_id").join(totals, "zone_id", "left").select("zone_id", F.coalesce("visits", F.lit(0)).alias("taxi_visits"))
    pairs = neighbours.select(F.inline(F.array(F.struct(F.col("zone_a").alias("zone_id"), F.col("zone_b").alias("other")),
                                               F.struct(F.col("zone_b").alias("zone_id"), F.col("zone_a").alias("other")))))
    around = pairs.join(zones.select(F.col("zone_id").alias("other"), "taxi_visits"), "other").groupBy("zone_id").agg(
        F.count(F.lit(1)).alias("neighbours"), F.sum("taxi_visits").alias("neighbour_visits"))
    zones = zones.join(around, "zone_id", "left").fillna(0, ["neighbours", "neighbour_visits"])

    def test(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("zone_id")
        high, low = chance_of_sums(rows.taxi_visits.to_numpy(), rows.neighbours.to_numpy(), rows.neighbour_visits.to_numpy(), draws)
        return rows.assign(p_high=high, p_low=low)

    schema = "zone_id int, taxi_visits long, neighbours long, neighbour_visits long, p_high double, p_low double"
    found = zones.groupBy().applyInPandas(test, schema)
    return found.withColumns({c: F.when(~F.isnan(c), F.col(c)) for c in ("p_high", "p_low")})


def balanced_flows(trips: np.ndarray, metres: np.ndarray) -> np.ndarray:
    """Flows ``p * q * exp(-c * metres)`` with the row sums, column sums and total distance of ``trips``."""
    out, into = trips.sum(axis=1), trips.sum(axis=0)
    scaled = metres / (metres.max() or 1)

    def flows(c: float) -> np.ndarray:
        weight = np.exp(-c * (scaled - (scaled.min() if c > 0 else scaled.max())))
        q = np.ones(len(into))
        for _ in range(10_000):
            p = out / (weight @ q)
            new = into / (p @ weight)
            done, q = np.allclose(new, q, rtol=1e-10, atol=0), new
            if done:
                break
        return p[:, None] * weight * q

    def excess(c: float) -> float:
        return float(((flows(c) - trips) * scaled).sum())

    c = _root(excess, float((trips * scaled).sum()) * 1e-9)
    return flows(c)


def _root(falling: Callable[[float], float], close: float) -> float:
    """Where a falling function is zero, or 0 if it stays on one side within reach."""
    low, high = -1.0, 1.0
    while falling(low) < 0:
        low *= 2
        if low < -200:
            return 0.0
    while falling(high) > 0:
        high *= 2
        if high > 200:
            return 0.0
    for _ in range(80):
        middle = (low + high) / 2
        value = falling(middle)
        if abs(value) <= close:
            return middle
        low, high = (middle, high) if value > 0 else (low, middle)
    return (low + high) / 2


def expected_zone_flows(zone_trips: DataFrame, centroids: DataFrame) -> DataFrame:
    """``from_zone_id, to_zone_id, trips, expected_trips, ratio`` of all zones with departures and arrivals.

    ``zone_trips`` has ``from_zone_id, to_zone_id, trips``.  Expected trips
    keep every zone's departures and arrivals and the total distance between
    centroids, and fall off evenly with distance.  A ratio far from 1 marks a
    pair with unusual demand.  Trips of zones without a centroid are left out.
    """
    known = centroids.dropna()
    ends = [known.select(F.col("zone_id").alias(f"{end}_zone_id"), F.col("latitude").alias(f"{end}_latitude"),
                         F.col("longitude").alias(f"{end}_longitude")) for end in ("from", "to")]
    pairs = zone_trips.groupBy("from_zone_id", "to_zone_id").agg(F.sum("trips").alias("trips")) \
        .join(ends[0], "from_zone_id").join(ends[1], "to_zone_id")

    def balance(rows: pd.DataFrame) -> pd.DataFrame:
        trips = rows.pivot(index="from_zone_id", columns="to_zone_id", values="trips").fillna(0).sort_index().sort_index(axis=1)
        a = rows.drop_duplicates("from_zone_id").set_index("from_zone_id").loc[trips.index, ["from_latitude", "from_longitude"]]
        b = rows.drop_duplicates("to_zone_id").set_index("to_zone_id").loc[trips.columns, ["to_latitude", "to_longitude"]]
        lat_a, lon_a, lat_b, lon_b = (np.radians(x) for x in (*a.to_numpy().T[:, :, None], *b.to_numpy().T))
        half = np.sin((lat_b - lat_a) / 2) ** 2 + np.cos(lat_a) * np.cos(lat_b) * np.sin((lon_b - lon_a) / 2) ** 2
        expected = balanced_flows(trips.to_numpy(float), 2 * np.arcsin(np.sqrt(half)))
        n, m = trips.shape
        out = pd.DataFrame({"from_zone_id": np.repeat(trips.index, m), "to_zone_id": np.tile(trips.columns, n),
                            "trips": trips.to_numpy().ravel().astype(int), "expected_trips": expected.ravel()})
        return out.assign(ratio=out.trips / out.expected_trips)

    return pairs.groupBy().applyInPandas(
        balance, "from_zone_id int, to_zone_id int, trips long, expected_trips double, ratio double")
