"""Simplification of the zone map with borders that stay joined.

The map is one graph: vertices at one position are one node, and a border that
two zones share is one edge.  Leaving a node out replaces its two edges by one
in every zone at once, so neighbouring zones can never drift apart.  Each round
tests all nodes side by side and leaves out those that do not get in each
other's way; it ends when no single node can go.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velozone.operators.geometry import explode_vertices, ring_segments
from velozone.session import ensure_checkpoint_dir

TILE_FEET = 2000.0  # side of the squares in which edges look for others that they might cross


def _turn(a: Column, b: Column, p: Column) -> Column:
    """Above zero if ``p`` lies left of the line from ``a`` to ``b``, zero if on it."""
    return (b["x"] - a["x"]) * (p["y"] - a["y"]) - (b["y"] - a["y"]) * (p["x"] - a["x"])


def _distance(p: Column, a: Column, b: Column) -> Column:
    """From point ``p`` to the stretch between ``a`` and ``b``."""
    dx, dy = b["x"] - a["x"], b["y"] - a["y"]
    share = ((p["x"] - a["x"]) * dx + (p["y"] - a["y"]) * dy) / (dx * dx + dy * dy)
    share = F.greatest(F.lit(0.0), F.least(F.lit(1.0), share))
    return F.hypot(p["x"] - a["x"] - share * dx, p["y"] - a["y"] - share * dy)


def _meet(a: Column, b: Column, p: Column, q: Column) -> Column:
    """Whether edges ``a-b`` and ``p-q`` have a point in common other than a common end."""
    def apart(axis):
        return ((F.greatest(a[axis], b[axis]) < F.least(p[axis], q[axis]))
                | (F.greatest(p[axis], q[axis]) < F.least(a[axis], b[axis])))

    def same_way(end, u, v):
        ahead = (u["x"] - end["x"]) * (v["x"] - end["x"]) + (u["y"] - end["y"]) * (v["y"] - end["y"])
        return (_turn(end, u, v) == 0) & (ahead > 0)

    cross = ~apart("x") & ~apart("y") & (F.signum(_turn(a, b, p)) * F.signum(_turn(a, b, q)) <= 0) \
        & (F.signum(_turn(p, q, a)) * F.signum(_turn(p, q, b)) <= 0)
    return (F.when(a == p, same_way(a, b, q)).when(a == q, same_way(a, b, p))
            .when(b == p, same_way(b, a, q)).when(b == q, same_way(b, a, p)).otherwise(cross))


def _tiled(edges: DataFrame, tile: float) -> DataFrame:
    """Each edge once per square that its bounding box touches."""
    def span(axis):
        low, high = F.least(F.col("a")[axis], F.col("b")[axis]), F.greatest(F.col("a")[axis], F.col("b")[axis])
        return F.sequence(F.floor(low / tile), F.floor(high / tile))
    return edges.withColumn("tx", F.explode(span("x"))).withColumn("ty", F.explode(span("y")))


def _nodes(rings: DataFrame) -> DataFrame:
    """Each ring's nodes with their two neighbours there, in a fixed order."""
    def corner(edge):
        return F.struct(edge["x1"].alias("x"), edge["y1"].alias("y"))

    def corners(s):
        n = F.size(s)
        return F.transform(s, lambda edge, i: F.struct(corner(edge).alias("node"), F.array_sort(F.array(
            corner(s[(i + n - 1) % n]), corner(s[(i + 1) % n]))).alias("around")))

    listed = F.transform(F.array(ring_segments(F.col("verts"))), corners)  # so that the edges are listed once a ring
    return rings.select("ring_id", F.explode(F.flatten(listed)).alias("v")).select("ring_id", "v.node", "v.around")


def removable_vertices(projected: DataFrame, tolerance: float, tile: float = TILE_FEET) -> DataFrame:
    """Positions ``node`` (x, y) that the map can do without.

    ``projected``: zone_id and geometry in map units.  A node may go if it lies
    between the same two neighbours wherever it occurs, every ring keeps three
    nodes, all nodes left out lie within ``tolerance`` of the edge in their
    place, and that edge meets others only at common ends.  A node on the
    straight line between its neighbours changes no shape and skips the last test.
    """
    spark = projected.sparkSession
    ensure_checkpoint_dir(spark)
    rings = projected.select("zone_id", F.posexplode("geometry").alias("part", "rings")) \
        .select("zone_id", "part", F.posexplode("rings").alias("ring", "verts")) \
        .select(F.struct("zone_id", "part", "ring").alias("ring_id"), "verts")
    nodes = _nodes(rings).checkpoint()
    members = nodes.select("ring_id", "node").distinct().checkpoint()
    free = nodes.groupBy("node").agg(F.min("around").alias("least"), F.max("around").alias("most")) \
        .where((F.col("least") == F.col("most")) & (F.col("least")[0] != F.col("least")[1])
               & ~F.array_contains("least", F.col("node"))).select("node").checkpoint()
    edges = nodes.select("node", F.explode("around").alias("other")) \
        .select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct() \
        .select("a", "b", F.array().cast("array<struct<x:double,y:double>>").alias("gone")).checkpoint()
    removed = nodes.select("node").limit(0)
    while True:
        left = members.join(removed, "node", "left_anti")
        chosen = _next_nodes(edges, free, left, tolerance, tile).checkpoint()
        if chosen.isEmpty():
            return removed
        ends = chosen.select(F.col("node").alias("end"))
        edges = edges.join(ends, F.col("a") == F.col("end"), "left_anti").join(ends, F.col("b") == F.col("end"), "left_anti") \
            .unionByName(chosen.select("a", "b", "gone")).checkpoint()
        removed = removed.unionByName(chosen.select("node"))


def _next_nodes(edges: DataFrame, free: DataFrame, members: DataFrame, tolerance: float, tile: float) -> DataFrame:
    """Nodes that can go together, each with the edge ``a-b`` in its place and all that this edge replaces."""
    sides = edges.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("other"), "gone"),
                                           F.struct(F.col("b").alias("node"), F.col("a").alias("other"), "gone"))).alias("s")) \
        .select("s.*").join(free, "node")
    sizes = members.groupBy("ring_id").agg(F.count(F.lit(1)).alias("n")).where("n <= 4")
    small = members.join(sizes, "ring_id")
    can = sides.groupBy("node").agg(F.min("other").alias("a"), F.max("other").alias("b"),
                                    F.flatten(F.collect_list("gone")).alias("gone")) \
        .withColumn("gone", F.concat("gone", F.array("node"))) \
        .where((F.col("a") != F.col("b"))
               & F.forall("gone", lambda p: _distance(p, F.col("a"), F.col("b")) <= tolerance)) \
        .join(small.where("n <= 3").select("node"), "node", "left_anti") \
        .withColumn("rank", F.struct(F.xxhash64("node"), F.col("node"))).checkpoint()

    bent = can.where(_turn(F.col("a"), F.col("b"), F.col("node")) != 0).select("node", "a", "b")
    others = _tiled(edges.select("a", "b"), tile).select(F.col("a").alias("p"), F.col("b").alias("q"), "tx", "ty")
    blocked = _tiled(bent, tile).join(others, ["tx", "ty"]) \
        .where((F.col("p") != F.col("node")) & (F.col("q") != F.col("node"))
               & _meet(F.col("a"), F.col("b"), F.col("p"), F.col("q"))).select("node").distinct()
    can = can.join(blocked, "node", "left_anti").checkpoint()

    # Of nodes that get in each other's way, the one with the least rank goes first.
    ranks = can.select(F.col("node").alias("rival"), F.col("rank").alias("rival_rank"))
    beside = can.select("node", "rank", F.explode(F.array("a", "b")).alias("rival")).join(ranks, "rival")
    tiles = _tiled(can.select("node", "rank", "a", "b"), tile)
    new = tiles.select(F.col("rank").alias("rival_rank"), F.col("a").alias("p"), F.col("b").alias("q"), "tx", "ty")
    across = tiles.join(new, ["tx", "ty"]).where((F.col("rival_rank") < F.col("rank"))
                                                 & _meet(F.col("a"), F.col("b"), F.col("p"), F.col("q")))
    four = small.where("n = 4").select("ring_id", "node").join(can.select("node", "rank"), "node")
    in_ring = four.join(four.select("ring_id", F.col("rank").alias("rival_rank")), "ring_id")
    waits = beside.select("node", "rank", "rival_rank").unionByName(across.select("node", "rank", "rival_rank")) \
        .unionByName(in_ring.select("node", "rank", "rival_rank")).where(F.col("rival_rank") < F.col("rank"))
    return can.join(waits.select("node").distinct(), "node", "left_anti").select("node", "a", "b", "gone")


def simplified_zone_map(projected: DataFrame, zones: DataFrame, tolerance: float = 100.0) -> DataFrame:
    """The geometry of ``zones`` without the vertices that the map can do without.

    ``projected`` holds the same vertices in map units, in which ``tolerance``
    is given.  Rings stay closed; a ring whose first vertex went starts at the next one left.
    """
    gone = removable_vertices(projected, tolerance)
    where = ["zone_id", "part", "ring", "vertex"]
    lost = explode_vertices(projected).select(*where, F.struct("x", "y").alias("node")).join(gone, "node").select(*where)
    rings = explode_vertices(zones).join(lost, where, "left_anti").groupBy("zone_id", "part", "ring") \
        .agg(F.array_sort(F.collect_list(F.struct("vertex", "x", "y"))).alias("v")) \
        .withColumn("v", F.transform("v", lambda v: F.struct(v["x"].alias("x"), v["y"].alias("y")))) \
        .withColumn("v", F.when(F.col("v")[0] == F.element_at("v", -1), F.col("v")).otherwise(F.concat("v", F.array(F.col("v")[0]))))
    parts = rings.groupBy("zone_id", "part").agg(F.array_sort(F.collect_list(F.struct("ring", "v"))).alias("r"))
    return parts.groupBy("zone_id").agg(F.array_sort(F.collect_list(F.struct("part", F.col("r.v").alias("r")))).alias("p")) \
        .select("zone_id", F.col("p.r").alias("geometry"))
