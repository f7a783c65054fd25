"""Zone geometry: reprojection, normalization, centroids, orientation, text formats, extent."""

import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from velozone.functions.geo import lcc_forward, lcc_inverse
from velozone.operators import geometry as geo
from velozone.sources.tables import MULTIPOLYGON, read_table


def _ring(*xy):
    pts = [{"x": float(x), "y": float(y)} for x, y in xy]
    return pts + [pts[0]]


def _zones(spark, rows):
    return spark.createDataFrame(rows, f"zone_id int, geometry {MULTIPOLYGON.simpleString()}")


def test_reprojection_round_trips_within_a_millionth_of_a_foot(spark, sf_small):
    zones = read_table(spark, sf_small, "zone_shapes")
    verts = geo.explode_vertices(geo.ingest_zones(zones).select("zone_id", F.col("rings").alias("geometry")))
    lon, lat = lcc_inverse(F.col("x"), F.col("y"))
    back = verts.select("x", "y", lon.alias("lon"), lat.alias("lat"))
    fx, fy = lcc_forward(F.col("lon"), F.col("lat"))
    err = back.select(F.max(F.abs(fx - F.col("x"))).alias("ex"), F.max(F.abs(fy - F.col("y"))).alias("ey")).first()
    assert err.ex < 1e-6 and err.ey < 1e-6


def test_projection_origin_maps_to_origin_latitude(spark):
    df = spark.createDataFrame([(984250.0, 0.0)], "x double, y double")
    lon, lat = lcc_inverse(F.col("x"), F.col("y"))
    row = df.select(lon.alias("lon"), lat.alias("lat")).first()
    assert row.lon == pytest.approx(-74.0, abs=1e-12)
    assert row.lat == pytest.approx(40.0 + 10.0 / 60.0, abs=1e-12)


def test_prepare_zone_table_keeps_structure(spark, sf_small):
    shapes = read_table(spark, sf_small, "zone_shapes")
    prepared = geo.prepare_zone_table(shapes)
    norm = geo.normalize_multipolygons(shapes)
    a = {r.zone_id: r for r in prepared.collect()}
    b = {r.zone_id: r for r in norm.collect()}
    assert len(a) == shapes.count() == len(b)
    for zid, row in a.items():
        proj = b[zid].geometry
        assert [[len(r) for r in p] for p in row.geometry] == [[len(r) for r in p] for p in proj]
        assert b[zid].parts == len(proj)
        assert b[zid].holes == sum(len(p) - 1 for p in proj)
        first = row.geometry[0][0][0]
        assert -75 < first.x < -73 and 40 < first.y < 41.5


def test_normalize_wraps_polygons_and_keeps_multipolygons(spark):
    poly = [_ring((0, 0), (1, 0), (1, 1))]
    multi = [[_ring((0, 0), (1, 0), (1, 1))], [_ring((5, 5), (6, 5), (6, 6)), _ring((5.2, 5.1), (5.8, 5.1), (5.8, 5.5))]]
    rows = spark.createDataFrame(
        [(1, 1.0, 1.0, "A", 1, "B", "Polygon", poly, None), (2, 1.0, 1.0, "C", 2, "B", "MultiPolygon", None, multi),
         (3, 1.0, 1.0, "D", 3, "B", "Point", None, None)],
        "objectid int, shape_leng double, shape_area double, zone string, location_id int, borough string, "
        "shape_type string, polygon array<array<struct<x:double,y:double>>>, multipolygon "
        + MULTIPOLYGON.simpleString())
    out = {r.zone_id: r for r in geo.normalize_multipolygons(rows).collect()}
    assert set(out) == {1, 2}
    assert (out[1].parts, out[1].holes) == (1, 0)
    assert (out[2].parts, out[2].holes) == (2, 1)


def _centroid_exact(geometry):
    """Centroid with exact rational arithmetic, as the reference for the float computation."""
    from fractions import Fraction as Q
    w = mx = my = Q(0)
    for part in geometry:
        for i, ring in enumerate(part):
            pts = [(Q(v["x"]), Q(v["y"])) for v in ring]
            a = cx = cy = Q(0)
            for (x1, y1), (x2, y2) in zip(pts[:-1], pts[1:]):
                c = x1 * y2 - x2 * y1
                a += c
                cx += (x1 + x2) * c
                cy += (y1 + y2) * c
            if a == 0:
                continue
            wt = abs(a) / 2 * (1 if i == 0 else -1)
            w += wt
            mx += wt * cx / (3 * a)
            my += wt * cy / (3 * a)
    return (float(mx / w), float(my / w)) if w else (None, None)


def test_centroids_match_shoelace_and_ignore_winding(spark, sf_small):
    square_cw = [[_ring((0, 0), (0, 2), (2, 2), (2, 0)), _ring((0.5, 0.5), (1, 0.5), (1, 1), (0.5, 1))]]
    flat = [[_ring((0, 0), (1, 0), (2, 0))]]
    out = {r.zone_id: r for r in geo.zone_centroids(_zones(spark, [(1, square_cw), (2, flat)])).collect()}
    ex, ey = _centroid_exact(square_cw)
    assert out[1].longitude == pytest.approx(ex, abs=1e-12) and out[1].latitude == pytest.approx(ey, abs=1e-12)
    assert out[2].longitude is None and out[2].latitude is None
    zones = geo.prepare_zone_table(read_table(spark, sf_small, "zone_shapes"))
    real = {r.zone_id: (r.longitude, r.latitude) for r in geo.zone_centroids(zones).collect()}
    for r in zones.collect()[:40]:
        ex, ey = _centroid_exact(r.geometry)
        assert real[r.zone_id][0] == pytest.approx(ex, abs=1e-9)
        assert real[r.zone_id][1] == pytest.approx(ey, abs=1e-9)


def _signed(ring):
    return sum(a["x"] * b["y"] - b["x"] * a["y"] for a, b in zip(ring[:-1], ring[1:])) / 2


def test_orientation_is_idempotent_and_keeps_vertices(spark, sf_small):
    zones = geo.prepare_zone_table(read_table(spark, sf_small, "zone_shapes"))
    once = geo.orient_zones(zones)
    twice = geo.orient_zones(once)
    a = {r.zone_id: r.geometry for r in once.collect()}
    b = {r.zone_id: r.geometry for r in twice.collect()}
    orig = {r.zone_id: r.geometry for r in zones.collect()}
    assert a == b
    for zid, g in a.items():
        for p, part in enumerate(g):
            for i, ring in enumerate(part):
                assert ring[0] == ring[-1] == orig[zid][p][i][0]
                assert sorted((v.x, v.y) for v in ring) == sorted((v.x, v.y) for v in orig[zid][p][i])
                assert (_signed(ring) <= 0) if i == 0 else (_signed(ring) >= 0)


def test_wkt_round_trips(spark, sf_small):
    zones = geo.prepare_zone_table(read_table(spark, sf_small, "zone_shapes"))
    text = geo.zone_wkt(zones)
    assert text.first().wkt.startswith("MULTIPOLYGON (((")
    back = text.select("zone_id", geo.geometry_from_wkt(F.col("wkt")).alias("g"))
    a = {r.zone_id: r.geometry for r in zones.collect()}
    b = {r.zone_id: r.g for r in back.collect()}
    assert a == b


def test_geojson_and_features_parse(spark, sf_small):
    zones = geo.prepare_zone_table(read_table(spark, sf_small, "zone_shapes"))
    gj = geo.zone_geojson(zones)
    rows = gj.collect()
    assert [r.zone_id for r in rows] == sorted(r.zone_id for r in rows)
    orient = {r.zone_id: r.geometry for r in geo.orient_zones(zones).collect()}
    for r in rows[:20]:
        obj = json.loads(r.geometry)
        assert obj["type"] == "MultiPolygon"
        assert obj["coordinates"] == [[[[v.x, v.y] for v in ring] for ring in part] for part in orient[r.zone_id]]
    feats = geo.zone_features(gj).collect()
    f = json.loads(feats[0].feature)
    assert f["type"] == "Feature" and f["id"] == feats[0].zone_id and f["properties"] == {}
    assert f["geometry"]["type"] == "MultiPolygon"


def test_extent_and_center(spark, sf_small):
    zones = geo.prepare_zone_table(read_table(spark, sf_small, "zone_shapes"))
    ext = geo.zone_extent(zones).first()
    xs = [v.x for r in zones.collect() for p in r.geometry for ring in p for v in ring]
    ys = [v.y for r in zones.collect() for p in r.geometry for ring in p for v in ring]
    assert (ext.xmin, ext.xmax, ext.ymin, ext.ymax) == (min(xs), max(xs), min(ys), max(ys))
    c = geo.extent_center(geo.zone_extent(zones)).first()
    assert c.longitude == (min(xs) + max(xs)) / 2 and c.latitude == (min(ys) + max(ys)) / 2


def test_densify_reaches_minimum_and_keeps_shape(spark):
    zones = _zones(spark, [(1, [[_ring((0, 0), (4, 0), (4, 4), (0, 4))]])])
    dense = zones.select("zone_id", geo.densify_geometry(F.col("geometry"), 1000).alias("g")).first().g
    ring = dense[0][0]
    assert len({(v.x, v.y) for v in ring}) >= 1000
    assert ring[0] == ring[-1]
    assert all(v.x in (0.0, 4.0) or v.y in (0.0, 4.0) for v in ring)
