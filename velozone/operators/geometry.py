"""Geometry of the zone table, as expressions over nested arrays.

A geometry is ``array<array<array<struct<x,y>>>>``: parts, rings, vertices,
with ``x`` = longitude after reprojection.  Zones are a small dimension table,
so these per-zone transforms run as higher-order functions inside one scan;
nothing here shuffles except the one-row extent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velozone.functions.geo import lcc_inverse
from velozone.settings import NY_LONG_ISLAND_FTUS
from velozone.sources.tables import MULTIPOLYGON
from velozone.sources.zones import ingest_zones


def map_vertices(geometry: Column, fn) -> Column:
    """Apply ``fn(vertex) -> struct`` to every vertex, keeping parts and rings."""
    return F.transform(geometry, lambda part: F.transform(part, lambda ring: F.transform(ring, fn)))


def all_vertices(geometry: Column) -> Column:
    return F.flatten(F.flatten(geometry))


def _xy(x: Column, y: Column) -> Column:
    return F.struct(x.alias("x"), y.alias("y"))


def reproject(geometry: Column, proj=NY_LONG_ISLAND_FTUS) -> Column:
    """Projected geometry to longitude/latitude degrees, vertex by vertex."""
    def to_degrees(v):
        lon, lat = lcc_inverse(v["x"], v["y"], proj)
        return _xy(lon, lat)
    return map_vertices(geometry, to_degrees)


def normalize_multipolygons(zone_shapes: DataFrame) -> DataFrame:
    """Every zone as a multipolygon in projected units, with its counts of parts and holes."""
    zones = ingest_zones(zone_shapes)
    holes = F.aggregate(F.transform("rings", lambda part: F.size(part) - 1), F.lit(0), lambda acc, v: acc + v)
    return zones.select("zone_id", F.col("rings").alias("geometry"),
                        F.size("rings").alias("parts"), holes.alias("holes"))


def prepare_zone_table(zone_shapes: DataFrame, proj=NY_LONG_ISLAND_FTUS) -> DataFrame:
    """The zone table: key, name, borough and a longitude/latitude multipolygon.

    Part, ring and vertex order, ring direction and closure are kept.
    """
    zones = ingest_zones(zone_shapes)
    return zones.select("zone_id", "zone_name", "borough",
                        reproject(F.col("rings"), proj).cast(MULTIPOLYGON).alias("geometry"))


def explode_vertices(zones: DataFrame, geometry: str = "geometry") -> DataFrame:
    """One row per vertex: zone_id, part, ring, vertex, x, y."""
    parts = zones.select("zone_id", F.posexplode(geometry).alias("part", "rings"))
    rings = parts.select("zone_id", "part", F.posexplode("rings").alias("ring", "verts"))
    verts = rings.select("zone_id", "part", "ring", F.posexplode("verts").alias("vertex", "v"))
    return verts.select("zone_id", "part", "ring", "vertex", F.col("v.x").alias("x"), F.col("v.y").alias("y"))


def reproject_zones(zone_shapes: DataFrame, proj=NY_LONG_ISLAND_FTUS) -> DataFrame:
    """One row per vertex of every ring with its longitude and latitude."""
    zones = ingest_zones(zone_shapes).select("zone_id", F.col("rings").alias("geometry"))
    verts = explode_vertices(zones)
    lon, lat = lcc_inverse(F.col("x"), F.col("y"), proj)
    return verts.select("zone_id", "part", "ring", "vertex", lon.alias("longitude"), lat.alias("latitude"))


def _closed(ring: Column) -> Column:
    first = F.get(ring, 0)
    last = F.get(ring, F.size(ring) - 1)
    return F.when((F.size(ring) > 0) & ((first["x"] != last["x"]) | (first["y"] != last["y"])),
                  F.concat(ring, F.array(first))).otherwise(ring)


def ring_segments(ring: Column) -> Column:
    """Consecutive vertex pairs of a ring, closing it when the last vertex is not the first."""
    closed = _closed(ring)
    n = F.greatest(F.size(closed) - 1, F.lit(0))
    return F.zip_with(F.slice(closed, 1, n), F.slice(closed, 2, n),
                      lambda a, b: F.struct(a["x"].alias("x1"), a["y"].alias("y1"),
                                            b["x"].alias("x2"), b["y"].alias("y2")))


def ring_cross_terms(ring: Column) -> Column:
    """Shoelace terms ``x_i * y_{i+1} - x_{i+1} * y_i`` relative to the ring's first vertex."""
    x0 = F.get(ring, 0)["x"]
    y0 = F.get(ring, 0)["y"]
    return F.transform(ring_segments(ring), lambda s: (s["x1"] - x0) * (s["y2"] - y0) - (s["x2"] - x0) * (s["y1"] - y0))


def ring_signed_area(ring: Column) -> Column:
    """Signed shoelace area; positive for counter-clockwise rings (x east, y north)."""
    return F.aggregate(ring_cross_terms(ring), F.lit(0.0), lambda acc, v: acc + v) / 2


def zone_edges(zones: DataFrame, geometry: str = "geometry") -> DataFrame:
    """One row per ring segment: zone_id, part, ring, edge, x1, y1, x2, y2, plus the zone's x range."""
    xs = F.transform(all_vertices(F.col(geometry)), lambda v: v["x"])
    parts = zones.select("zone_id", F.array_min(xs).alias("zone_xmin"), F.array_max(xs).alias("zone_xmax"),
                         F.posexplode(geometry).alias("part", "rings"))
    rings = parts.select("zone_id", "zone_xmin", "zone_xmax", "part", F.posexplode("rings").alias("ring", "verts"))
    segs = rings.select("zone_id", "zone_xmin", "zone_xmax", "part", "ring",
                        F.posexplode(ring_segments(F.col("verts"))).alias("edge", "s"))
    return segs.select("zone_id", "part", "ring", "edge", "s.x1", "s.y1", "s.x2", "s.y2", "zone_xmin", "zone_xmax")


def zone_centroids(zones: DataFrame) -> DataFrame:
    """Area centroid of each zone, planar in the geometry's own units.

    Each ring's area and first moments come from shoelace sums taken relative
    to the ring's first vertex, which keeps digits for small rings far from
    the origin.  A shell weighs ``+|area|``, a hole ``-|area|``, whatever its
    winding; the zone centroid is the weighted mean of its ring centroids.
    A zone of zero total area gets nulls.  The centroid may lie outside the zone.
    """
    def ring_stats(ring, idx):
        x0 = F.get(ring, 0)["x"]
        y0 = F.get(ring, 0)["y"]
        terms = F.transform(ring_segments(ring), lambda s: F.struct(
            ((s["x1"] - x0) * (s["y2"] - y0) - (s["x2"] - x0) * (s["y1"] - y0)).alias("c"),
            (s["x1"] + s["x2"] - x0 * 2).alias("sx"),
            (s["y1"] + s["y2"] - y0 * 2).alias("sy")))
        sums = F.aggregate(terms, F.struct(F.lit(0.0).alias("a"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my")),
                           lambda acc, t: F.struct((acc["a"] + t["c"]).alias("a"),
                                                   (acc["mx"] + t["sx"] * t["c"]).alias("mx"),
                                                   (acc["my"] + t["sy"] * t["c"]).alias("my")))

        def weigh(sums):
            a2 = sums["a"]
            w = F.abs(a2) / 2 * F.when(idx == 0, F.lit(1.0)).otherwise(F.lit(-1.0))
            # Ring centroid = first vertex + moment / (3 * twice-area); zero-area rings weigh nothing.
            cx = F.when(a2 != 0, x0 + sums["mx"] / (a2 * 3)).otherwise(F.lit(0.0))
            cy = F.when(a2 != 0, y0 + sums["my"] / (a2 * 3)).otherwise(F.lit(0.0))
            return F.struct(w.alias("w"), (w * cx).alias("mx"), (w * cy).alias("my"))

        return F.get(F.transform(F.array(sums), weigh), 0)  # so the sums are worked out once, not at every use

    rings = F.flatten(F.transform("geometry", lambda part: F.transform(part, ring_stats)))
    total = F.aggregate(rings, F.struct(F.lit(0.0).alias("w"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my")),
                        lambda acc, r: F.struct((acc["w"] + r["w"]).alias("w"), (acc["mx"] + r["mx"]).alias("mx"),
                                                (acc["my"] + r["my"]).alias("my")))
    out = zones.select("zone_id", total.alias("t"))
    area = F.col("t.w")
    return out.select(
        "zone_id",
        F.when(area != 0, F.col("t.mx") / area).alias("longitude"),
        F.when(area != 0, F.col("t.my") / area).alias("latitude"),
    )


def orient_geometry(geometry: Column, shells_clockwise: bool = True) -> Column:
    """Shells clockwise and holes counter-clockwise (or the reverse when asked).

    A reversed ring stays closed and keeps its first vertex.
    """
    def fix_ring(ring, idx):
        area = ring_signed_area(ring)
        is_shell = idx == 0
        ccw_wanted = ~is_shell if shells_clockwise else is_shell
        wrong = F.when(ccw_wanted, area < 0).otherwise(area > 0)
        return F.when(wrong, F.reverse(ring)).otherwise(ring)
    return F.transform(geometry, lambda part: F.transform(part, fix_ring))


def orient_zones(zones: DataFrame, shells_clockwise: bool = True) -> DataFrame:
    return zones.select("zone_id", orient_geometry(F.col("geometry"), shells_clockwise).alias("geometry"))


def _num(c: Column) -> Column:
    return c.cast("string")


def geometry_wkt(geometry: Column) -> Column:
    """WKT text of a multipolygon: ``MULTIPOLYGON (((x y, ...), (hole ...)), ((...)))``."""
    def ring_text(ring):
        return F.concat(F.lit("("), F.array_join(
            F.transform(ring, lambda v: F.concat(_num(v["x"]), F.lit(" "), _num(v["y"]))), ", "), F.lit(")"))

    def part_text(part):
        return F.concat(F.lit("("), F.array_join(F.transform(part, ring_text), ", "), F.lit(")"))

    return F.concat(F.lit("MULTIPOLYGON ("), F.array_join(F.transform(geometry, part_text), ", "), F.lit(")"))


def geometry_from_wkt(wkt: Column) -> Column:
    """Parse multipolygon WKT text back into the nested geometry (POLYGON text gives one part)."""
    text = F.trim(wkt)
    body = F.regexp_replace(text, r"^\s*(MULTIPOLYGON|POLYGON)\s*", "")
    is_multi = F.upper(text).startswith("MULTIPOLYGON")
    inner = F.when(is_multi, F.regexp_replace(body, r"^\(\s*\(\s*\(|\)\s*\)\s*\)$", ""))\
        .otherwise(F.regexp_replace(body, r"^\(\s*\(|\)\s*\)$", ""))
    parts = F.when(is_multi, F.split(inner, r"\)\s*\)\s*,\s*\(\s*\(")).otherwise(F.array(inner))

    def parse_ring(ring):
        return F.transform(F.split(F.trim(ring), r"\s*,\s*"), lambda v: F.struct(
            F.split(F.trim(v), r"\s+")[0].cast("double").alias("x"),
            F.split(F.trim(v), r"\s+")[1].cast("double").alias("y")))

    return F.transform(parts, lambda part: F.transform(F.split(part, r"\)\s*,\s*\("), parse_ring))


def zone_wkt(zones: DataFrame) -> DataFrame:
    return zones.select("zone_id", geometry_wkt(F.col("geometry")).alias("wkt"))


def geometry_geojson(geometry: Column) -> Column:
    """GeoJSON MultiPolygon object text, coordinates as ``[x, y]`` pairs."""
    coords = map_vertices(geometry, lambda v: F.array(v["x"], v["y"]))
    return F.to_json(F.struct(F.lit("MultiPolygon").alias("type"), coords.alias("coordinates")))


def zone_geojson(zones: DataFrame, shells_clockwise: bool = True) -> DataFrame:
    """Each zone's oriented geometry as GeoJSON text, ordered by zone id."""
    oriented = orient_geometry(F.col("geometry"), shells_clockwise)
    return zones.select("zone_id", geometry_geojson(oriented).alias("geometry")).orderBy("zone_id")


GEOJSON_MULTIPOLYGON = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("coordinates", T.ArrayType(T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType()))))),
])


def zone_features(zone_geojson_df: DataFrame) -> DataFrame:
    """Wrap each GeoJSON geometry as a Feature whose id is the zone id and with no properties."""
    feature = F.to_json(F.struct(
        F.lit("Feature").alias("type"),
        F.col("zone_id").alias("id"),
        F.create_map().cast("map<string,string>").alias("properties"),
        F.from_json("geometry", GEOJSON_MULTIPOLYGON).alias("geometry"),
    ))
    return zone_geojson_df.select("zone_id", feature.alias("feature"))


def zone_extent(zones: DataFrame) -> DataFrame:
    """Bounding box of all zones: per-zone minima and maxima, then one small global aggregate."""
    verts = all_vertices(F.col("geometry"))
    xs = F.transform(verts, lambda v: v["x"])
    ys = F.transform(verts, lambda v: v["y"])
    per_zone = zones.select(F.array_min(xs).alias("xmin"), F.array_min(ys).alias("ymin"),
                            F.array_max(xs).alias("xmax"), F.array_max(ys).alias("ymax"))
    return per_zone.agg(F.min("xmin").alias("xmin"), F.min("ymin").alias("ymin"),
                        F.max("xmax").alias("xmax"), F.max("ymax").alias("ymax"))


def extent_center(extent: DataFrame) -> DataFrame:
    """Midpoint of the bounding box (the map's default centre, not an area centroid)."""
    return extent.select(((F.col("xmin") + F.col("xmax")) / 2).alias("longitude"),
                         ((F.col("ymin") + F.col("ymax")) / 2).alias("latitude"))


def densify_geometry(geometry: Column, min_vertices: int) -> Column:
    """Insert evenly spaced points on every segment until the zone has at least ``min_vertices``.

    Every segment is split into the same number of pieces ``k = ceil((min - 1) / segments)``,
    so the shape is unchanged and the count of distinct vertices reaches the minimum.
    """
    segments = F.aggregate(F.flatten(F.transform(geometry, lambda part: F.transform(
        part, lambda ring: F.size(ring) - 1))), F.lit(0), lambda acc, v: acc + v)
    k = F.greatest(F.lit(1), F.ceil((F.lit(min_vertices - 1)) / F.greatest(segments, F.lit(1))).cast("int"))

    def densify_ring(ring):
        n = F.size(ring)
        pieces = F.transform(F.sequence(F.lit(0), F.greatest(n - 2, F.lit(0))), lambda i: F.transform(
            F.sequence(F.lit(0), k - 1), lambda j: F.struct(
                (ring[i]["x"] + (ring[i + 1]["x"] - ring[i]["x"]) * j / k).alias("x"),
                (ring[i]["y"] + (ring[i + 1]["y"] - ring[i]["y"]) * j / k).alias("y"))))
        return F.when(n < 2, ring).otherwise(F.concat(F.flatten(pieces), F.array(ring[n - 1])))

    return F.transform(geometry, lambda part: F.transform(part, densify_ring))
