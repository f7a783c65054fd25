"""Spatial joins against brute-force answers, including edge, hole, part and overlap cases."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from velozone.functions.geo import haversine_m
from velozone.operators import geometry as geo
from velozone.operators import spatial as sp
from velozone.sources.tables import MULTIPOLYGON, read_table

from .helpers import crossing_inside


def _ring(*xy):
    pts = [{"x": float(x), "y": float(y)} for x, y in xy]
    return pts + [pts[0]]


ZONES = [
    # Square with a square hole.
    (1, [[_ring((0, 0), (0.01, 0), (0.01, 0.01), (0, 0.01)), _ring((0.004, 0.004), (0.006, 0.004), (0.006, 0.006), (0.004, 0.006))]]),
    # Two parts, the second counter-clockwise.
    (2, [[_ring((0.02, 0), (0.03, 0), (0.03, 0.01), (0.02, 0.01))], [_ring((0.04, 0.0), (0.05, 0.0), (0.045, 0.01))]]),
    # Overlaps zone 1 on its right half and shares the edge x = 0.01 with nothing.
    (3, [[_ring((0.005, 0.002), (0.015, 0.002), (0.015, 0.008), (0.005, 0.008))]]),
    # Shares the edge x = 0.02 with zone 2's first part.
    (4, [[_ring((0.01, 0.0), (0.02, 0.0), (0.02, 0.01), (0.01, 0.01))]]),
]


def _zones(spark, rows=ZONES):
    return spark.createDataFrame(rows, f"zone_id int, geometry {MULTIPOLYGON.simpleString()}")


def _points(spark, pts):
    return spark.createDataFrame([(float(x), float(y)) for x, y in pts], "longitude double, latitude double")


def _expected(pts, zones):
    out = set()
    px = [p[0] for p in pts]
    py = [p[1] for p in pts]
    for zid, geom in zones:
        for i in np.nonzero(crossing_inside(px, py, geom))[0]:
            out.add((float(px[i]), float(py[i]), zid))
    return out


def _grid_points():
    rng = random.Random(5)
    pts = {(round(x * 0.001, 3), round(y * 0.001, 3)) for x in range(-2, 54) for y in range(-2, 13)}
    pts |= {(rng.uniform(-0.002, 0.052), rng.uniform(-0.002, 0.012)) for _ in range(400)}
    return sorted(pts)


@pytest.mark.parametrize("band", [0.0005, 0.002, 0.05])
def test_points_in_zones_matches_brute_force(spark, band):
    pts = _grid_points()
    got = sp.points_in_zones(_points(spark, pts), _zones(spark), band_deg=band).collect()
    assert {(r.longitude, r.latitude, r.zone_id) for r in got} == _expected(pts, ZONES)


def test_boundary_hole_and_overlap_rules(spark):
    pts = [(0.005, 0.005), (0.002, 0.002), (0.0, 0.005), (0.004, 0.005), (0.007, 0.005), (0.012, 0.005),
           (0.02, 0.005), (0.025, 0.005), (0.045, 0.005), (0.01, 0.005)]
    got = {(r.longitude, r.latitude, r.zone_id)
           for r in sp.points_in_zones(_points(spark, pts), _zones(spark)).collect()}
    assert (0.005, 0.005, 1) not in got          # inside the hole
    assert (0.002, 0.002, 1) in got
    assert not any(p[:2] == (0.0, 0.005) for p in got)      # on the shell
    assert (0.004, 0.005, 1) not in got          # on the hole's edge
    assert {(0.007, 0.005, 1), (0.007, 0.005, 3)} <= got     # overlapping zones both match
    assert not any(p[:2] == (0.02, 0.005) for p in got)      # shared edge belongs to neither
    assert (0.045, 0.005, 2) in got and (0.025, 0.005, 2) in got
    assert (0.01, 0.005, 3) in got and not any(p == (0.01, 0.005, 1) for p in got)


def test_result_ignores_ring_direction(spark):
    flipped = [(zid, [[list(reversed(r)) for r in part] for part in geom]) for zid, geom in ZONES]
    pts = _grid_points()
    a = {tuple(r) for r in sp.points_in_zones(_points(spark, pts), _zones(spark)).collect()}
    b = {tuple(r) for r in sp.points_in_zones(_points(spark, pts), _zones(spark, flipped)).collect()}
    assert a == b


def test_real_zones_match_brute_force_and_plan_has_no_nested_loop(spark, sf_small):
    zones = geo.prepare_zone_table(read_table(spark, sf_small, "zone_shapes")).persist()
    rng = random.Random(11)
    ext = geo.zone_extent(zones).first()
    pts = [(round(rng.uniform(ext.xmin, ext.xmax), 3), round(rng.uniform(ext.ymin, ext.ymax), 3)) for _ in range(1500)]
    pts = sorted(set(pts))
    result = sp.points_in_zones(_points(spark, pts), zones)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan and "BatchEvalPython" not in plan
    got = {(r.longitude, r.latitude, r.zone_id) for r in result.collect()}
    expected = _expected(pts, [(r.zone_id, r.geometry) for r in zones.collect()])
    assert got == expected


def test_nearest_within_matches_brute_force(spark):
    rng = random.Random(3)
    centers = [(i, 40.7 + rng.uniform(-0.1, 0.1), -73.9 + rng.uniform(-0.1, 0.1)) for i in range(1, 21)]
    targets = [(f"b{i:04d}", 40.7 + rng.uniform(-0.12, 0.12), -73.9 + rng.uniform(-0.12, 0.12)) for i in range(1500)]
    targets += [("dup-a", 40.7, -73.9), ("dup-b", 40.7, -73.9), ("nowhere", None, -73.9)]
    c = spark.createDataFrame(centers, "zone_id int, latitude double, longitude double")
    t = spark.createDataFrame(targets, "business_id string, latitude double, longitude double")
    got = sp.nearest_within(c, t, 3000.0, 50).select("zone_id", "rank", "business_id", "distance").collect()
    pairs = c.alias("c").join(t.alias("t")).select(  # brute force pairs every centre with every target
        "c.zone_id", "t.business_id", F.round(haversine_m(F.col("c.latitude"), F.col("c.longitude"),
                                                          F.col("t.latitude"), F.col("t.longitude")), 3).alias("d"))
    rows = [r for r in pairs.collect() if r.d is not None and r.d <= 3000]
    expected = {}
    for zid in {r.zone_id for r in rows}:
        mine = sorted([r for r in rows if r.zone_id == zid], key=lambda r: (r.d, r.business_id))[:50]
        expected.update({(zid, k + 1): (r.business_id, r.d) for k, r in enumerate(mine)})
    assert {(r.zone_id, r.rank): (r.business_id, r.distance) for r in got} == expected


def test_nearest_any_matches_brute_force(spark):
    rng = random.Random(8)
    centers = [(i, 40.5 + rng.uniform(0, 0.5), -74.2 + rng.uniform(0, 0.5)) for i in range(1, 40)]
    targets = [(i, 40.6 + rng.uniform(0, 0.05), -74.0 + rng.uniform(0, 0.05)) for i in range(60)]
    targets += [(1000, 40.6, -74.0), (999, 40.6, -74.0)]
    c = spark.createDataFrame(centers, "zone_id int, latitude double, longitude double")
    t = spark.createDataFrame(targets, "station_id int, latitude double, longitude double")
    got = {r.zone_id: (r.station_id, r.distance) for r in sp.nearest_any(c, t).collect()}

    def hav(a, b, x, y):
        p1, p2 = math.radians(a), math.radians(x)
        h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(y - b) / 2) ** 2
        return 2 * 6371008.8 * math.asin(math.sqrt(min(h, 1.0)))

    for zid, lat, lon in centers:
        best = min(targets, key=lambda s: (hav(lat, lon, s[1], s[2]), s[0], s[1], s[2]))
        assert got[zid][0] == best[0]
        assert got[zid][1] == pytest.approx(hav(lat, lon, best[1], best[2]), rel=1e-9)


def test_zone_adjacency_needs_a_shared_segment(spark):
    rows = [
        (1, [[_ring((0, 0), (10, 0), (10, 10), (0, 10))]]),
        (2, [[_ring((10, 0), (20, 0), (20, 10), (10, 10))]]),          # shares the edge x = 10
        (3, [[_ring((20, 10), (30, 10), (30, 20), (20, 20))]]),        # touches zone 2 at one vertex
        (4, [[_ring((0, 10), (5, 10), (5, 20), (0, 20))]]),            # shares half of zone 1's top edge
    ]
    got = {(r.zone_a, r.zone_b): r.shared_vertices for r in sp.zone_adjacency(_zones(spark, rows), cell=4.0).collect()}
    assert got == {(1, 2): 2, (1, 4): 1}


def test_station_walk_coverage_matches_brute_force(spark):
    zones = _zones(spark, [(1, [[_ring((-73.95, 40.70), (-73.94, 40.70), (-73.94, 40.71), (-73.95, 40.71))]])])
    stations = spark.createDataFrame([(1, 40.705, -73.945), (2, 40.7001, -73.9499), (None, 40.705, -73.94)],
                                     "station_id int, latitude double, longitude double")
    got = sp.station_walk_coverage(zones, stations, walk_m=300.0).first()
    pts = [(round(-73.95 + i * 0.001, 3), round(40.70 + j * 0.001, 3)) for i in range(1, 10) for j in range(1, 10)]

    def hav(lat1, lon1, lat2, lon2):
        p1, p2 = math.radians(lat1), math.radians(lat2)
        h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
        return 2 * 6371008.8 * math.asin(math.sqrt(h))
    covered = [p for p in pts if any(hav(p[1], p[0], la, lo) <= 300 for la, lo in [(40.705, -73.945), (40.7001, -73.9499)])]
    assert (got.grid_points, got.covered_points) == (len(pts), len(covered))
    assert got.coverage == pytest.approx(len(covered) / len(pts))
