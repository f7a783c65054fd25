"""The land and taxi demand nearest to each bike station.

The map is cut into square tiles, each with the stations that may be nearest
somewhere in it, until a tile has few of them.  Every later step then works tile
by tile: a point looks only at its tile's stations, and zones are cut along the
lines halfway between those.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velozone.functions.geo import lcc_forward
from velozone.operators.geometry import ring_signed_area
from velozone.session import new_run_dir

COARSE = 4  # every tile lies in one square of this level, by which zones and tiles find each other
DEEPEST = 24  # many stations at equal distance from a point never part; their tile stays as it is
RING = "array<struct<x:double,y:double>>"


def _stored(df: DataFrame) -> DataFrame:
    path = new_run_dir(df.sparkSession, "catchments")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _square(x0: float, y0: float, side: float) -> tuple[Column, Column, Column]:
    """Left, lower edge and side of the tile ``level, tx, ty``."""
    size = F.lit(side) / F.pow(F.lit(2.0), F.col("level"))
    return F.lit(x0) + F.col("tx") * size, F.lit(y0) + F.col("ty") * size, size


def station_tiles(stations: DataFrame, x0: float, y0: float, side: float, few: int = 12) -> DataFrame:
    """Tiles ``level, tx, ty`` of a square, with every station (``x, y, latitude, longitude``) nearest to a point in it.

    A tile with more than ``few`` stations is split; ``few`` is at least 4, as up to that many meet wherever cells do.
    """
    low, base, size = _square(x0, y0, side)
    x, y = F.col("s.x"), F.col("s.y")
    zero = F.lit(0.0)
    near = F.hypot(F.greatest(low - x, x - low - size, zero), F.greatest(base - y, y - base - size, zero))
    far = F.hypot(F.greatest(F.abs(x - low), F.abs(x - low - size)), F.greatest(F.abs(y - base), F.abs(y - base - size)))
    open_tiles = stations.select(F.lit(0).alias("tx"), F.lit(0).alias("ty"), F.struct("x", "y", "latitude", "longitude").alias("s"))
    done = None
    for level in range(1, DEEPEST + 1):
        quarters = F.explode(F.array(*[F.struct((F.col("tx") * 2 + i).alias("tx"), (F.col("ty") * 2 + j).alias("ty"))
                                       for i in (0, 1) for j in (0, 1)])).alias("t")
        rows = open_tiles.select(quarters, "s").select(F.lit(level).alias("level"), "t.tx", "t.ty", "s") \
            .withColumn("near", near).withColumn("far", far)
        # No station farther off than the nearest one can ever be is nearest anywhere in the tile.
        reach = rows.groupBy("tx", "ty").agg((F.min("far") * (1 + 1e-9)).alias("reach"))
        rows = _stored(rows.join(reach, ["tx", "ty"]).where("near <= reach").select("level", "tx", "ty", "s"))
        if level < COARSE:
            open_tiles = rows.select("tx", "ty", "s")
            continue
        full = rows.groupBy("tx", "ty").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > (few if level < DEEPEST else 2**62))
        part = rows.join(full, ["tx", "ty"], "left_anti").groupBy("level", "tx", "ty").agg(F.collect_list("s").alias("rivals"))
        done = part if done is None else done.unionByName(part)
        open_tiles = _stored(rows.join(full.select("tx", "ty"), ["tx", "ty"], "left_semi").select("tx", "ty", "s"))
        if open_tiles.isEmpty():
            break
    return _stored(done)


def _cut(ring: Column, lines: Column) -> Column:
    """The part of a ring (not closed) where ``a*x + b*y <= c`` for each of ``lines``."""
    def cut(points, line):
        def side(p):
            return line["a"] * p["x"] + line["b"] * p["y"] - line["c"]

        def step(p, i):
            q = points[(i + 1) % F.size(points)]
            at = side(p) / (side(p) - side(q))
            edge = F.struct((p["x"] + (q["x"] - p["x"]) * at).alias("x"), (p["y"] + (q["y"] - p["y"]) * at).alias("y"))
            return F.when((side(p) <= 0) & (side(q) <= 0), F.array(p)).when(side(p) <= 0, F.array(p, edge)) \
                .when(side(q) <= 0, F.array(edge)).otherwise(F.array().cast(RING))
        return F.flatten(F.transform(points, step))
    return F.aggregate(lines, ring.cast(RING), cut)


def _line(a, b, c) -> Column:
    return F.struct(a.cast("double").alias("a"), b.cast("double").alias("b"), c.cast("double").alias("c"))


def land_by_station(tiles: DataFrame, projected: DataFrame, x0: float, y0: float, side: float) -> DataFrame:
    """Area of the zones nearest to each station: ``latitude, longitude, area``."""
    low, base, size = _square(x0, y0, side)
    coarse = side / 2**COARSE

    def squares(axis, start):
        places = F.transform("ring", lambda v: v[axis])
        return F.explode(F.sequence(*[F.floor((f(places) - start) / coarse).cast("int") for f in (F.array_min, F.array_max)]))

    rings = projected.select(F.explode("geometry").alias("part")).select(F.posexplode("part").alias("hole", "ring")) \
        .where(F.size("ring") > 0).withColumn("whole", ring_signed_area(F.col("ring"))) \
        .withColumn("sign", F.signum("whole") * F.when(F.col("hole") == 0, 1).otherwise(-1)) \
        .withColumn("cx", squares("x", x0)).withColumn("cy", squares("y", y0))
    shrink = F.pow(F.lit(2.0), F.col("level") - COARSE)
    placed = tiles.withColumn("cx", F.floor(F.col("tx") / shrink).cast("int")).withColumn("cy", F.floor(F.col("ty") / shrink).cast("int"))
    one, none = F.lit(1.0), F.lit(0.0)
    # Places count from the tile's corner, which keeps digits.
    local = F.transform(F.slice("ring", 1, F.size("ring") - 1), lambda v: F.struct((v["x"] - low).alias("x"), (v["y"] - base).alias("y")))
    box = F.array(_line(-one, none, none), _line(one, none, size), _line(none, -one, none), _line(none, one, size))
    pieces = _stored(rings.join(placed, ["cx", "cy"]).select("sign", "rivals", low.alias("low"), base.alias("base"), _cut(local, box).alias("ring"))
                     .where(F.size("ring") > 2))

    def halfway(s, r):
        sx, sy, rx, ry = s["x"] - F.col("low"), s["y"] - F.col("base"), r["x"] - F.col("low"), r["y"] - F.col("base")
        return _line((rx - sx) * 2, (ry - sy) * 2, (rx - sx) * (rx + sx) + (ry - sy) * (ry + sy))

    each = pieces.withColumn("s", F.explode("rivals"))
    cell = _cut(F.col("ring"), F.transform(F.filter("rivals", lambda r: r != F.col("s")), lambda r: halfway(F.col("s"), r)))
    cells = _stored(each.select("s.latitude", "s.longitude", "sign", cell.alias("cell")).where(F.size("cell") > 2))
    return cells.groupBy("latitude", "longitude").agg(F.sum(F.col("sign") * ring_signed_area(F.col("cell"))).alias("area"))


def demand_by_station(tiles: DataFrame, points: DataFrame, x0: float, y0: float, side: float) -> DataFrame:
    """Visits at the ``points`` (x, y, visits) nearest to each station; ties go to the smaller latitude, then longitude."""
    def tile(value, start):
        return F.floor((value - start) / side * F.pow(F.lit(2.0), F.col("level"))).cast("int")
    levels = [r[0] for r in tiles.select("level").distinct().collect()]  # at most one for each depth
    found = points.withColumn("level", F.explode(F.array(*map(F.lit, levels)))) if levels else points.withColumn("level", F.lit(0))
    found = found.withColumn("tx", tile(F.col("x"), x0)).withColumn("ty", tile(F.col("y"), y0)).join(tiles, ["level", "tx", "ty"])
    nearest = F.array_min(F.transform("rivals", lambda s: F.struct(
        F.hypot(s["x"] - F.col("x"), s["y"] - F.col("y")).alias("d"), s["latitude"].alias("latitude"), s["longitude"].alias("longitude"))))
    return found.select(nearest.alias("s"), "visits").groupBy("s.latitude", "s.longitude").agg(F.sum("visits").alias("taxi_visits"))


def station_catchments(stations: DataFrame, projected: DataFrame, points: DataFrame) -> DataFrame:
    """Land (square map units) and taxi visits nearest to each station position.

    ``stations``: station_id, latitude, longitude; ``projected``: zones in map
    units; ``points``: longitude, latitude, visits, each inside a zone.  A
    position without land or visits gets zeros.
    """
    x, y = lcc_forward(F.col("longitude"), F.col("latitude"))
    places = _stored(stations.groupBy("latitude", "longitude").agg(F.min("station_id").alias("station_id"))
                     .withColumn("x", x).withColumn("y", y))
    corners = projected.select(F.explode(F.flatten(F.flatten("geometry"))).alias("v"))
    left, right, low, high = corners.agg(F.min("v.x"), F.max("v.x"), F.min("v.y"), F.max("v.y")).first()
    if left is None:
        left = right = low = high = 0.0
    side = max(right - left, high - low) * 1.02 + 1.0  # points on the map's edge may lie a hair outside in map units
    square = left - side / 100, low - side / 100, side
    tiles = station_tiles(places, *square)
    land = land_by_station(tiles, projected, *square)
    demand = demand_by_station(tiles, points.withColumn("x", x).withColumn("y", y), *square)
    return places.join(land, ["latitude", "longitude"], "left").join(demand, ["latitude", "longitude"], "left") \
        .select("latitude", "longitude", "station_id", F.coalesce("area", F.lit(0.0)).alias("area"),
                F.coalesce("taxi_visits", F.lit(0)).cast("long").alias("taxi_visits"))
