"""The simplified zone map against a test of every vertex and every pair of edges."""

from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from velozone.operators.geometry import explode_vertices
from velozone.operators.simplify import simplified_zone_map
from velozone.plans import catalog
from velozone.sources.zones import ingest_zones

SHAPE = "zone_id int, geometry array<array<array<struct<x:double,y:double>>>>"


def turn(a, b, p):
    return (b[..., 0] - a[..., 0]) * (p[..., 1] - a[..., 1]) - (b[..., 1] - a[..., 1]) * (p[..., 0] - a[..., 0])


def meets(a, b, edges):
    """Whether edge a-b has a point in common with each of ``edges`` other than a common end."""
    a, b, p, q = np.array(a), np.array(b), edges[:, 0], edges[:, 1]
    box = (np.maximum(a, b) >= np.minimum(p, q)).all(1) & (np.maximum(p, q) >= np.minimum(a, b)).all(1)
    out = box & (np.sign(turn(a, b, p)) * np.sign(turn(a, b, q)) <= 0) & (np.sign(turn(p, q, a)) * np.sign(turn(p, q, b)) <= 0)
    for i in np.flatnonzero(out):
        ends = {tuple(a), tuple(b)} & {tuple(p[i]), tuple(q[i])}
        if len(ends) == 1:
            end = np.array(ends.pop())
            u, v = (b if (a == end).all() else a), (q[i] if (p[i] == end).all() else p[i])
            out[i] = turn(end, u, v) == 0 and (u - end) @ (v - end) > 0
    return out


def far(points, a, b):
    points, a, b = np.array(points), np.array(a), np.array(b)
    share = np.clip((points - a) @ (b - a) / ((b - a) @ (b - a)), 0, 1)
    return np.hypot(*(points - a - share[:, None] * (b - a)).T).max()


def rings_of(rows):
    out = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.zone_id, r.part, r.ring, r.vertex)):
        out[r.zone_id, r.part, r.ring].append((r.x, r.y))
    assert all(ring[0] == ring[-1] for ring in out.values())
    return {k: ring[:-1] for k, ring in out.items()}


def check_map(before, after, tolerance):
    """No rule is broken, and no further vertex could go alone."""
    assert before.keys() == after.keys()
    around = defaultdict(set)
    for ring in before.values():
        for i, v in enumerate(ring):
            around[v].add(frozenset((ring[i - 1], ring[(i + 1) % len(ring)])))
    kept = {v for ring in after.values() for v in ring}
    assert all(len(around[v]) == 1 for v in around.keys() - kept)
    edges, inside = set(), defaultdict(set)  # what each edge replaces
    for key, ring in before.items():
        left = [v for v in ring if v in kept]
        assert len(set(left)) >= 3 and left[left.index(after[key][0]):] + left[:left.index(after[key][0])] == after[key]
        first = ring.index(left[0])
        last, gone = left[0], []
        for v in ring[first + 1:] + ring[:first + 1]:
            if v in kept:
                edges.add(frozenset((last, v)))
                inside[frozenset((last, v))] |= set(gone)
                last, gone = v, []
            else:
                gone.append(v)
    pairs = [tuple(e) for e in edges]
    table = np.array(pairs)
    for (a, b), edge in zip(pairs, table):
        if inside[frozenset((a, b))]:
            assert far(list(inside[frozenset((a, b))]), a, b) <= tolerance + 1e-6
            others = table[[{a, b} != set(p) for p in pairs]]
            assert not meets(a, b, others).any()
    now = defaultdict(set)
    for a, b in pairs:
        now[a].add(b), now[b].add(a)
    small = {v for ring in after.values() if len(set(ring)) <= 3 for v in ring}
    for v in kept - small:
        if len(around[v]) == 1 and len(now[v]) == 2:
            a, b = now[v]
            gone = inside[frozenset((a, v))] | inside[frozenset((v, b))] | {v}
            assert far(list(gone), a, b) > tolerance - 1e-6 or meets(a, b, table[[v not in p for p in pairs]]).any(), v
    return len(around), len(kept)


def test_whole_map(spark, sf_small):
    shapes = spark.read.parquet(f"{sf_small}/zone_shapes.parquet")
    feet = explode_vertices(ingest_zones(shapes).select("zone_id", F.col("rings").alias("geometry"))).collect()
    place = {(r.x, r.y): (f.x, f.y) for r, f in zip(
        sorted(explode_vertices(catalog.prepare_zone_table(spark, sf_small)).collect()), sorted(feet))}
    got = explode_vertices(catalog.simplified_zone_map(spark, sf_small)).collect()
    after = {k: [place[v] for v in ring] for k, ring in rings_of(got).items()}
    all_nodes, kept = check_map(rings_of(feet), after, 100.0)
    assert kept < all_nodes / 3


def square(x, y, side, bumps=()):
    ring = [(x, y), (x + side, y), *bumps, (x + side, y + side), (x, y + side), (x, y)]
    return [{"x": float(a), "y": float(b)} for a, b in ring]


def test_small_maps(spark):
    """Made-up zones: a shared wavy border, an islet beside it that blocks a shortcut, and a tiny triangle."""
    wave = [(1000, 100), (1060, 300), (1000, 500), (1000, 700)]
    left = square(0, 0, 1000, wave)
    right = [{"x": float(a), "y": float(b)} for a, b in [(1000, 0), (2000, 0), (2000, 1000), (1000, 1000), *wave[::-1], (1000, 0)]]
    islet = [{"x": a, "y": b} for a, b in [(1020.0, 300.0), (1030.0, 310.0), (1030.0, 290.0), (1020.0, 300.0)]]
    rows = [(1, [[left, islet]]), (2, [[right]]), (3, [[square(5000, 5000, 10)]])]
    zones = spark.createDataFrame(rows, SHAPE)
    got = simplified_zone_map(zones, zones, 100.0)
    before, after = rings_of(explode_vertices(zones).collect()), rings_of(explode_vertices(got).collect())
    check_map(before, after, 100.0)
    assert len(after[3, 0, 0]) == 3 and len(after[1, 0, 1]) == 3
    empty = spark.createDataFrame([], SHAPE)
    assert simplified_zone_map(empty, empty).collect() == []
