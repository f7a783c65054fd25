"""Breaks, hot spots and expected flows against plain searches and their defining sums."""

from itertools import combinations

import numpy as np
import pytest

from velozone.operators import demand
from velozone.plans import catalog


def cost(values, cuts, penalty):
    levels = np.split(values, cuts)
    return sum(((x - x.mean()) ** 2).sum() for x in levels) + penalty * len(cuts)


def test_breaks_cost_least_of_all_ways_to_cut():
    rng = np.random.default_rng(2)
    for _ in range(40):
        values = np.repeat(rng.normal(size=4) * 2, 4) + rng.normal(size=16) / 2
        penalty = float(rng.uniform(0.1, 4))
        ways = [c for n in range(5) for c in combinations(range(1, 16), n) if all(b - a >= 3 for a, b in zip((0, *c), (*c, 16)))]
        best = min(ways, key=lambda c: (round(cost(values, list(c), penalty), 9), len(c), c))
        assert demand.level_breaks(values, 3, penalty) == list(best)
    assert demand.level_breaks(np.full(30, 0.1), 6, 0.0) == []
    assert demand.level_breaks(np.arange(4.0), 6, 0.0) == []


def test_breaks_of_zones(spark):
    months = [f"{2015 + k // 12}-{k % 12 + 1:02}" for k in range(24)]
    rows = [(m, 1, 100 + k % 3 if k < 10 else 900 + k % 3) for k, m in enumerate(months)] + [(m, 2, 50) for m in months]
    rows += [(months[3], 3, 7), (None, 1, 5), ("x", 1, 5)]
    got = demand.demand_breaks(spark.createDataFrame(rows, "month string, zone_id int, visits long")).collect()
    assert [(r.zone_id, r.month) for r in got] == [(1, months[10])]
    assert got[0].visits_before == pytest.approx(np.mean([100 + k % 3 for k in range(10)]))
    assert demand.demand_breaks(spark.createDataFrame([], "month string, zone_id int, visits long")).collect() == []


def test_chances_match_a_count_of_all_draws():
    values, size = np.array([5, 1, 9, 9, 0, 3, 3]), np.array([2, 3, 0, 6, 1, 2, 5])
    sums = np.array([12, 13, 0, 21, 9, 6, 22])
    high, low = demand.chance_of_sums(values, size, sums, 20_000)
    for i in range(len(values)):
        if size[i]:
            drawn = np.array([sum(c) for c in combinations(np.delete(values, i), size[i])])
            assert abs(high[i] - (drawn >= sums[i]).mean()) < 0.015 and abs(low[i] - (drawn <= sums[i]).mean()) < 0.015
    assert np.isnan(high[2]) and np.isnan(low[2])


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_hot_spots_of_all_zones(spark, request, which):
    tables = request.getfixturevalue(which)
    got = catalog.demand_hot_spots(spark, tables).toPandas().set_index("zone_id")
    visits = catalog.taxi_zone_months(spark, tables).toPandas().groupby("zone_id").visits.sum()
    pairs = [(r.zone_a, r.zone_b) for r in catalog.zone_adjacency(spark, tables).collect()]
    around = {z: [b if a == z else a for a, b in pairs if z in (a, b)] for z in got.index}
    assert len(got) == spark.read.parquet(f"{tables}/zone_shapes.parquet").count()
    for zone, row in got.iterrows():
        assert row.taxi_visits == visits.get(zone, 0) and row.neighbours == len(around[zone])
        assert row.neighbour_visits == sum(visits.get(n, 0) for n in around[zone])
        assert np.isnan(row.p_high) if not around[zone] else row.p_high + row.p_low >= 1


@pytest.mark.parametrize("which", ["sf_small", "sf_mid", "odd_dir"])
def test_expected_flows_keep_sums_and_distance(spark, request, which):
    tables = request.getfixturevalue(which)
    got = catalog.expected_zone_flows(spark, tables).toPandas()
    places = catalog.zone_centroids(spark, tables).toPandas().set_index("zone_id")
    for end in ("from_zone_id", "to_zone_id"):
        sums = got.groupby(end)[["trips", "expected_trips"]].sum()
        assert np.allclose(sums.trips, sums.expected_trips, rtol=1e-6) and (sums.trips > 0).all()
    assert len(got) == got.from_zone_id.nunique() * got.to_zone_id.nunique()
    a, b = (np.radians(places.loc[got[c], ["latitude", "longitude"]].to_numpy()) for c in ("from_zone_id", "to_zone_id"))
    h = np.sin((b - a)[:, 0] / 2) ** 2 + np.cos(a[:, 0]) * np.cos(b[:, 0]) * np.sin((b - a)[:, 1] / 2) ** 2
    metres = 2 * 6371008.8 * np.arcsin(np.sqrt(h))
    assert (got.trips * metres).sum() == pytest.approx((got.expected_trips * metres).sum(), rel=1e-6)
    # what departures and arrivals leave of log(expected) is one multiple of the distance
    grid = got.assign(log=np.log(got.expected_trips), metres=metres).pivot(index="from_zone_id", columns="to_zone_id")
    log, d = (x - x.mean(axis=0) - x.mean(axis=1)[:, None] + x.mean() for x in (grid["log"].to_numpy(), grid["metres"].to_numpy()))
    c = (log * d).sum() / (d * d).sum()
    assert np.allclose(log, c * d, atol=1e-5)


def test_flows_that_no_distance_explains_ignore_it():
    trips = np.diag([4.0, 6.0])
    assert np.allclose(demand.balanced_flows(trips, 1 - np.eye(2)), np.outer([4, 6], [4, 6]) / 10)
