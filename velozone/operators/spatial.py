"""Spatial joins written as equi-joins on grid keys.

Spark has no spatial predicate, and a bare containment test would plan as a
nested-loop join.  Each join here first pairs rows through an integer grid
key (Patel and DeWitt's partition-based spatial-merge idea), so Catalyst plans
a hash join, and then applies an exact test to the few candidate pairs:

* ``points_in_zones`` - horizontal bands: a point meets only the zone edges
  whose latitude range covers its own, and a crossing-number test with an
  on-edge check decides strict interior (Hormann and Agathos, 2001).
* ``nearest_within`` - k nearest targets within a radius: each centre explodes
  into the cells covering its circle, targets keep their one cell.
* ``nearest_any`` - nearest target at any distance, via a pyramid of cell sizes.
* ``zone_adjacency`` - shared boundary segments through a cell join of edges.

The zone side comes from a dimension table that does not grow with trips.
It is broadcast only after its row count is checked; beyond the bound the
join falls back to a shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velozone.functions.geo import haversine_m
from velozone.operators.geometry import explode_vertices, zone_edges
from velozone.settings import EARTH_RADIUS_M


def points_in_zones(points: DataFrame, zones: DataFrame, band_deg: float = 0.002,
                    lon: str = "longitude", lat: str = "latitude") -> DataFrame:
    """Match points to every zone whose interior strictly contains them.

    ``points`` holds distinct ``(lon, lat)`` pairs; ``zones`` holds
    ``zone_id`` and a longitude/latitude ``geometry``.  A point matches a zone
    when it lies strictly inside one part's shell and outside that part's
    holes; a point on any edge of the zone does not match it.  Overlapping
    zones each match.  Output: ``lon, lat, zone_id``.
    """
    h = float(band_deg)
    edges = zone_edges(zones).select(
        "zone_id", "part", "x1", "y1", "x2", "y2", "zone_xmin", "zone_xmax",
        F.least("y1", "y2").alias("ymin"), F.greatest("y1", "y2").alias("ymax"),
        F.least("x1", "x2").alias("xmin"), F.greatest("x1", "x2").alias("xmax"))
    banded = edges.withColumn(
        "band", F.explode(F.sequence(F.floor(F.col("ymin") / h), F.floor(F.col("ymax") / h))))
    pts = points.select(F.col(lon).alias("px"), F.col(lat).alias("py")) \
        .where(F.col("px").isNotNull() & F.col("py").isNotNull()) \
        .withColumn("band", F.floor(F.col("py") / h))
    pairs = pts.join(banded, "band").where(
        (F.col("py") >= F.col("ymin")) & (F.col("py") <= F.col("ymax"))
        & (F.col("px") <= F.col("xmax"))
        & (F.col("px") >= F.col("zone_xmin")) & (F.col("px") <= F.col("zone_xmax")))
    # Orientation of the point against the directed edge; zero means collinear.
    cross = ((F.col("x2") - F.col("x1")) * (F.col("py") - F.col("y1"))
             - (F.col("px") - F.col("x1")) * (F.col("y2") - F.col("y1")))
    straddles = (F.col("y1") > F.col("py")) != (F.col("y2") > F.col("py"))
    crosses_east = straddles & ((cross > 0) == (F.col("y2") > F.col("y1")))
    on_edge = (cross == 0) & (F.col("px") >= F.col("xmin"))
    per_part = pairs.groupBy("px", "py", "zone_id", "part").agg(
        (F.sum(crosses_east.cast("int")) % 2 == 1).alias("odd"),
        F.max(on_edge).alias("touch"))
    per_zone = per_part.groupBy("px", "py", "zone_id").agg(
        F.max("odd").alias("inside"), F.max("touch").alias("touch"))
    return per_zone.where(F.col("inside") & ~F.col("touch")).select(
        F.col("px").alias(lon), F.col("py").alias(lat), "zone_id")


def _cell(value, size: float):
    return F.floor(value / F.lit(size)).cast("long")


def _covering_cells(lat, lon, radius_m: float, cell_deg: float, radius_col=None):
    """Array of ``struct(cy, cx)`` for the cells that cover a circle around ``(lat, lon)``."""
    r = radius_col if radius_col is not None else F.lit(radius_m)
    dlat = F.degrees(r / F.lit(EARTH_RADIUS_M))
    far_lat = F.least(F.abs(lat) + dlat, F.lit(89.9))
    dlon = F.least(dlat / F.cos(F.radians(far_lat)), F.lit(180.0))
    ys = F.sequence(_cell(lat - dlat, cell_deg), _cell(lat + dlat, cell_deg))
    xs = F.sequence(_cell(lon - dlon, cell_deg), _cell(lon + dlon, cell_deg))
    return F.flatten(F.transform(ys, lambda y: F.transform(xs, lambda x: F.struct(y.alias("cy"), x.alias("cx")))))


def within_radius(centers: DataFrame, targets: DataFrame, radius_m: float, key: str = "zone_id",
                  target_id: str = "business_id", cell_deg: float | None = None, decimals: int | None = 3) -> DataFrame:
    """All (centre, target) pairs within ``radius_m`` metres, with their great-circle distance.

    ``centers``: ``key, latitude, longitude``; ``targets``: ``target_id,
    latitude, longitude`` plus payload.  Distances are rounded to ``decimals``
    before the radius test when given.  The circle's cells are widened by one
    metre so that rounding never hides a target.
    """
    cell = cell_deg or math.degrees(radius_m / EARTH_RADIUS_M)
    c = centers.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        F.col(key), F.col("latitude").alias("c_lat"), F.col("longitude").alias("c_lon"),
        F.inline(_covering_cells(F.col("latitude"), F.col("longitude"), radius_m + 1.0, cell)))
    t = targets.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()) \
        .withColumn("cy", _cell(F.col("latitude"), cell)).withColumn("cx", _cell(F.col("longitude"), cell))
    pairs = t.join(c, ["cy", "cx"])
    dist = haversine_m(F.col("c_lat"), F.col("c_lon"), F.col("latitude"), F.col("longitude"))
    if decimals is not None:
        dist = F.round(dist, decimals)
    return pairs.withColumn("distance", dist).where(F.col("distance") <= radius_m) \
        .drop("cy", "cx", "c_lat", "c_lon")


def nearest_within(centers: DataFrame, targets: DataFrame, radius_m: float, k: int, key: str = "zone_id",
                   target_id: str = "business_id", **kwargs) -> DataFrame:
    """The ``k`` nearest targets within ``radius_m`` of each centre, ranked 1..k.

    Ties go to the smaller target id.  The filter on ``row_number`` lets Spark
    keep only the best ``k`` rows per centre in each task before the shuffle,
    so a centre in a dense area never gathers all its candidates in one task.
    """
    pairs = within_radius(centers, targets, radius_m, key=key, target_id=target_id, **kwargs)
    w = Window.partitionBy(key).orderBy(F.col("distance").asc(), F.col(target_id).asc())
    return pairs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def nearest_any(centers: DataFrame, targets: DataFrame, key: str = "zone_id", target_id: str = "station_id",
                base_cell_deg: float = 0.005, levels: int = 16) -> DataFrame:
    """The nearest target to each centre at any distance, without pairing everything.

    Targets are indexed at ``levels`` cell sizes that double from
    ``base_cell_deg``.  Per centre, the finest level at which its 3x3 cell block
    holds a target bounds the nearest distance; an exact search then covers a
    circle of that bound at that level.  Ties go to the smaller target id, then
    latitude, then longitude.  Output: ``key, target_id, latitude, longitude, distance``.
    """
    sizes = [base_cell_deg * (2 ** i) for i in range(levels)]
    level_arr = F.array(*[F.struct(F.lit(i).alias("level"), F.lit(s).alias("size")) for i, s in enumerate(sizes)])
    tgt = targets.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()) \
        .select(target_id, "latitude", "longitude", F.inline(level_arr)) \
        .select(target_id, "latitude", "longitude", "level",
                F.floor(F.col("latitude") / F.col("size")).cast("long").alias("cy"),
                F.floor(F.col("longitude") / F.col("size")).cast("long").alias("cx"))
    occupied = tgt.select("level", "cy", "cx").distinct()
    ctr = centers.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()) \
        .select(key, F.col("latitude").alias("c_lat"), F.col("longitude").alias("c_lon"))
    offsets = F.array(*[F.struct(F.lit(dy).alias("dy"), F.lit(dx).alias("dx"))
                        for dy in (-1, 0, 1) for dx in (-1, 0, 1)])
    blocks = ctr.select(key, "c_lat", "c_lon", F.inline(level_arr)).select(
        key, "level", "size", F.inline(offsets),
        F.floor(F.col("c_lat") / F.col("size")).cast("long").alias("y0"),
        F.floor(F.col("c_lon") / F.col("size")).cast("long").alias("x0")) \
        .select(key, "level", "size", (F.col("y0") + F.col("dy")).alias("cy"), (F.col("x0") + F.col("dx")).alias("cx"))
    found = occupied.join(blocks, ["level", "cy", "cx"]) \
        .groupBy(key).agg(F.min("level").alias("level"))
    # Any target in the 3x3 block lies within two cell diagonals of the centre.
    bound = ctr.join(found, key).withColumn("size", F.element_at(
        F.array(*[F.lit(s) for s in sizes]), F.col("level") + 1))
    bound = bound.withColumn("radius", F.radians(F.col("size") * 2 * math.sqrt(2) * 1.01) * F.lit(EARTH_RADIUS_M))
    search = bound.select(key, "c_lat", "c_lon", "level", F.inline(
        _covering_cells_dynamic(F.col("c_lat"), F.col("c_lon"), F.col("radius"), F.col("size"))))
    cand = tgt.join(search, ["level", "cy", "cx"])
    cand = cand.withColumn("distance", haversine_m(F.col("c_lat"), F.col("c_lon"), F.col("latitude"),
                                                   F.col("longitude")))
    w = Window.partitionBy(key).orderBy("distance", target_id, "latitude", "longitude")
    best = cand.withColumn("rn", F.row_number().over(w)).where(F.col("rn") == 1)
    return best.select(key, target_id, "latitude", "longitude", "distance")


def _covering_cells_dynamic(lat, lon, radius, size):
    dlat = F.degrees(radius / F.lit(EARTH_RADIUS_M))
    far_lat = F.least(F.abs(lat) + dlat, F.lit(89.9))
    dlon = F.least(dlat / F.cos(F.radians(far_lat)), F.lit(180.0))
    ys = F.sequence(F.floor((lat - dlat) / size).cast("long"), F.floor((lat + dlat) / size).cast("long"))
    xs = F.sequence(F.floor((lon - dlon) / size).cast("long"), F.floor((lon + dlon) / size).cast("long"))
    return F.flatten(F.transform(ys, lambda y: F.transform(xs, lambda x: F.struct(y.alias("cy"), x.alias("cx")))))


def zone_adjacency(zones: DataFrame, cell: float = 2000.0, tolerance: float = 1e-9) -> DataFrame:
    """Pairs of zones (``zone_a < zone_b``) whose boundaries share a segment of positive length.

    Works in any planar units (``cell`` is in those units).  Edges meet through
    the grid cells of their bounding boxes; a pair counts when the second edge
    lies on the first edge's line (within ``tolerance`` of its length) and
    their extents along it overlap by more than a point.  ``shared_vertices``
    counts distinct vertices common to both zones, through an exact equi-join.
    """
    edges = zone_edges(zones).select("zone_id", "x1", "y1", "x2", "y2") \
        .where((F.col("x1") != F.col("x2")) | (F.col("y1") != F.col("y2")))
    edges = edges.select("*", F.inline(F.flatten(F.transform(
        F.sequence(_cell(F.least("y1", "y2"), cell), _cell(F.greatest("y1", "y2"), cell)),
        lambda y: F.transform(F.sequence(_cell(F.least("x1", "x2"), cell), _cell(F.greatest("x1", "x2"), cell)),
                              lambda x: F.struct(y.alias("cy"), x.alias("cx")))))))
    a = edges.select(*[F.col(c).alias(f"a_{c}") for c in ("zone_id", "x1", "y1", "x2", "y2")], "cy", "cx")
    b = edges.select(*[F.col(c).alias(f"b_{c}") for c in ("zone_id", "x1", "y1", "x2", "y2")], "cy", "cx")
    pairs = a.join(b, ["cy", "cx"]).where(F.col("a_zone_id") < F.col("b_zone_id"))
    dx = F.col("a_x2") - F.col("a_x1")
    dy = F.col("a_y2") - F.col("a_y1")
    len2 = dx * dx + dy * dy

    def cross(px, py):
        return dx * (py - F.col("a_y1")) - dy * (px - F.col("a_x1"))

    def along(px, py):
        return (dx * (px - F.col("a_x1")) + dy * (py - F.col("a_y1"))) / len2

    tol = F.lit(tolerance) * len2
    collinear = (F.abs(cross(F.col("b_x1"), F.col("b_y1"))) <= tol) & (F.abs(cross(F.col("b_x2"), F.col("b_y2"))) <= tol)
    t1, t2 = along(F.col("b_x1"), F.col("b_y1")), along(F.col("b_x2"), F.col("b_y2"))
    overlap = F.least(F.lit(1.0), F.greatest(t1, t2)) - F.greatest(F.lit(0.0), F.least(t1, t2))
    touching = pairs.where(collinear & (overlap > F.lit(1e-12))) \
        .select(F.col("a_zone_id").alias("zone_a"), F.col("b_zone_id").alias("zone_b")).distinct()
    verts = explode_vertices(zones).select("zone_id", "x", "y").distinct()
    va = verts.select(F.col("zone_id").alias("zone_a"), "x", "y")
    vb = verts.select(F.col("zone_id").alias("zone_b"), "x", "y")
    shared = va.join(vb, ["x", "y"]).where(F.col("zone_a") < F.col("zone_b")) \
        .groupBy("zone_a", "zone_b").agg(F.count(F.lit(1)).alias("shared_vertices"))
    return touching.join(shared, ["zone_a", "zone_b"], "left") \
        .select("zone_a", "zone_b", F.coalesce("shared_vertices", F.lit(0)).cast("long").alias("shared_vertices"))


def zone_grid_points(zones: DataFrame, step_deg: float = 0.001, **pip_kwargs) -> DataFrame:
    """The points of a regular ``step_deg`` grid that lie strictly inside each zone.

    Candidates come from each zone's bounding box, so their number is bounded
    by the zones' area at this resolution, not by any trip volume.
    """
    xs = F.transform(F.flatten(F.flatten("geometry")), lambda v: v["x"])
    ys = F.transform(F.flatten(F.flatten("geometry")), lambda v: v["y"])
    boxes = zones.select(F.ceil(F.array_min(xs) / step_deg).cast("long").alias("i0"),
                         F.floor(F.array_max(xs) / step_deg).cast("long").alias("i1"),
                         F.ceil(F.array_min(ys) / step_deg).cast("long").alias("j0"),
                         F.floor(F.array_max(ys) / step_deg).cast("long").alias("j1"))
    decimals = max(0, -int(math.floor(math.log10(step_deg))))
    cand = boxes.select(F.explode(F.sequence("i0", "i1")).alias("i"), "j0", "j1") \
        .select("i", F.explode(F.sequence("j0", "j1")).alias("j")) \
        .select(F.round(F.col("i") * step_deg, decimals).alias("longitude"),
                F.round(F.col("j") * step_deg, decimals).alias("latitude")).distinct()
    return points_in_zones(cand, zones, **pip_kwargs)


def station_walk_coverage(zones: DataFrame, stations_df: DataFrame, walk_m: float = 300.0,
                          step_deg: float = 0.001) -> DataFrame:
    """Share of each zone's grid points within ``walk_m`` metres of a bike station.

    Stations are the centres of the radius join (their cells are few), grid
    points the targets; a point near several stations counts once.
    """
    points = zone_grid_points(zones, step_deg)
    targets = points.select(F.concat_ws(",", F.col("longitude").cast("string"), F.col("latitude").cast("string"))
                            .alias("point_id"), "longitude", "latitude").distinct()
    centres = stations_df.where(F.col("station_id").isNotNull()).select(
        F.concat_ws(",", F.col("station_id").cast("string"), F.col("latitude").cast("string"),
                    F.col("longitude").cast("string")).alias("station_key"), "latitude", "longitude").distinct()
    near = within_radius(centres, targets, walk_m, key="station_key", target_id="point_id", decimals=None)
    covered = near.select("longitude", "latitude").distinct().withColumn("covered", F.lit(1))
    per_zone = points.join(covered, ["longitude", "latitude"], "left").groupBy("zone_id").agg(
        F.count(F.lit(1)).alias("grid_points"), F.count("covered").alias("covered_points"))
    return per_zone.select("zone_id", "grid_points", "covered_points",
                           (F.col("covered_points") / F.col("grid_points")).alias("coverage"))
