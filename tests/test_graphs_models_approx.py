"""Graph algorithms, models and approximations against exact or brute-force answers."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from velozone.operators import approx
from velozone.operators import graphs
from velozone.plans import catalog


def test_pagerank_matches_power_iteration(spark):
    edges = [(1, 2, 3.0), (2, 1, 1.0), (2, 3, 1.0), (3, 3, 2.0), (4, 1, 1.0)]   # node 5 is dangling
    n = 5
    e = spark.createDataFrame(edges, "src int, dst int, weight double")
    nodes = spark.range(1, n + 1).select(F.col("id").cast("int").alias("node"))
    got = {r.node: r.score for r in graphs.pagerank(e, nodes).collect()}
    w = np.zeros((n, n))
    for a, b, x in edges:
        w[a - 1, b - 1] += x
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        out = w.sum(axis=1)
        flow = np.array([sum(r[a] * w[a, b] / out[a] for a in range(n) if out[a] > 0) for b in range(n)])
        lost = sum(r[a] for a in range(n) if out[a] == 0)
        r = 0.15 / n + 0.85 * (flow + lost / n)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)
    for i in range(n):
        assert got[i + 1] == pytest.approx(r[i], abs=1e-9)


def test_connected_components_match_union_find(spark):
    pairs = [(1, 2), (2, 3), (10, 11), (3, 4), (20, 20), (7, 8), (8, 6), (30, 31), (31, 32), (32, 33), (33, 34)]
    e = spark.createDataFrame(pairs, "a int, b int")
    nodes = spark.createDataFrame([(i,) for i in sorted({x for p in pairs for x in p} | {99})], "node int")
    got = {r.node: r.component for r in graphs.connected_components(e, nodes).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in pairs:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    find(99)
    expected = {x: find(x) for x in parent}
    assert got == expected


def test_connected_components_of_a_long_chain_take_few_rounds(spark):
    chain = np.random.default_rng(3).permutation(2000).tolist()
    e = spark.createDataFrame(list(zip(chain, chain[1:])), "a int, b int")
    nodes = spark.range(2000).select(F.col("id").cast("int").alias("node"))
    got = graphs.connected_components(e, nodes, max_iter=15).collect()
    assert len(got) == 2000 and {r.component for r in got} == {0}


def test_station_components_on_data(spark, sf_mid):
    comps = catalog.station_components(spark, sf_mid).toPandas()
    assert comps.station_id.is_unique
    sizes = comps.groupby("component").station_id.count()
    assert (comps.set_index("station_id").component.groupby(level=0).first().index >= 0).all()
    for comp, size in sizes.items():
        assert (comps[comps.component == comp]["size"] == size).all()
        assert comps[comps.component == comp].station_id.min() == comp


def test_bike_demand_model_beats_mean_on_held_out_rows(spark, sf_mid):
    scored = catalog.bike_demand_model(spark, sf_mid).toPandas()
    test = scored[scored.split == "test"]
    train = scored[scored.split == "train"]
    assert len(test) > 20 and (scored.split == "score").any()
    y = np.log1p(test.bike_visits.values)
    pred = np.log1p(test.predicted_bike_visits.values)
    base = np.log1p(train.bike_visits.values).mean()
    assert ((y - pred) ** 2).mean() < ((y - base) ** 2).mean()


def test_approximations_within_their_bounds(spark, sf_mid):
    grid = catalog.grid_visits(spark, sf_mid)
    est = {r.month: r.cells for r in catalog.approx_grid_cells(spark, sf_mid).collect()}
    exact = {r.month: r["count"] for r in grid.groupBy("month").count().collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[m] - exact[m]) <= 0.05 * exact[m] for m in exact)
    q = catalog.approx_trip_distance_quantiles(spark, sf_mid).toPandas().set_index("month")
    rows = catalog.ingest_zone_trips(spark, sf_mid)  # month of each trip
    dist = (spark.read.parquet(f"{sf_mid}/taxi_zone_rows.parquet").select("source_file", "line_no", "trip_distance")
            .distinct().where("trip_distance IS NOT NULL AND NOT isnan(trip_distance) AND trip_distance >= 0")
            .withColumn("month", F.regexp_extract("source_file", r"tripdata_(\d{4}-\d{2})\.csv", 1)).toPandas())
    assert rows.count() > 0
    for month, g in dist.groupby("month"):
        v = np.sort(g.trip_distance.values)
        n = len(v)
        for name, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            value = q.loc[month, name]
            lo, hi = np.searchsorted(v, value, "left") + 1, np.searchsorted(v, value, "right")
            target = math.ceil(p * n)
            assert value in v
            assert lo - 0.01 * n - 1e-9 <= target <= hi + 0.01 * n + 1e-9
    hh = {r.zone_id: r.pickups for r in catalog.approx_pickup_heavy_hitters(spark, sf_mid).collect()}
    pick = (spark.read.parquet(f"{sf_mid}/taxi_zone_rows.parquet").select("source_file", "line_no", "pu_location_id")
            .distinct().where("pu_location_id IS NOT NULL").groupBy("pu_location_id").count().toPandas())
    total = pick["count"].sum()
    for _, r in pick.iterrows():
        if r["count"] > 0.01 * total:
            assert abs(hh[r.pu_location_id] - r["count"]) <= 0.001 * total
        if r["count"] < 0.005 * total:
            assert r.pu_location_id not in hh
