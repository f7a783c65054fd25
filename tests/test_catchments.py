"""Station catchments against a search of all stations for every point, and against the zones' areas."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from velozone.functions.geo import lcc_forward
from velozone.operators.catchments import land_by_station, station_tiles
from velozone.plans import catalog


def feet(spark, places):
    x, y = lcc_forward(F.col("longitude"), F.col("latitude"))
    return np.array(spark.createDataFrame(places[["longitude", "latitude"]]).select(x, y).toPandas())


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_all_stations(spark, request, which):
    tables = request.getfixturevalue(which)
    got = catalog.station_catchments(spark, tables).toPandas().sort_values(["latitude", "longitude"], ignore_index=True)
    stations = catalog.stations(spark, tables).toPandas().groupby(["latitude", "longitude"], dropna=False).station_id.min().reset_index()
    assert np.allclose(got[["latitude", "longitude", "station_id"]], stations, rtol=0, atol=0, equal_nan=True)
    area = 0.0
    for zone in catalog.normalize_multipolygons(spark, tables).collect():
        for part in zone.geometry:
            for i, ring in enumerate(part):
                v = np.array(ring) - np.array(ring[0])
                area += abs((v[:-1, 0] * v[1:, 1] - v[1:, 0] * v[:-1, 1]).sum()) / 2 * (1 if i == 0 else -1)
    assert got.area.sum() == pytest.approx(area, rel=1e-9)
    inside = catalog.points_in_zones(spark, tables).toPandas()[["longitude", "latitude"]].drop_duplicates()
    visits = catalog.grid_visits(spark, tables).toPandas().groupby(["longitude", "latitude"]).visits.sum().reset_index()
    points = inside.merge(visits)
    at, to = feet(spark, points), feet(spark, got)
    nearest = [np.hypot(*(to - p).T).argmin() for p in at]
    assert (np.bincount(nearest, points.visits, len(got)) == got.taxi_visits).all()


def test_cells_of_a_square(spark):
    """Made-up stations, four of them equally far from the middle, on a square with a hole."""
    def ring(a, b):
        return [{"x": float(x), "y": float(y)} for x, y in [(a, a), (b, a), (b, b), (a, b), (a, a)]]
    zones = spark.createDataFrame([(1, [[ring(0, 100), ring(40, 60)]])], "zone_id int, geometry array<array<array<struct<x:double,y:double>>>>")
    rows = [(float(x), float(y), float(y), float(x)) for x, y in [(25, 25), (75, 25), (25, 75), (75, 75), (500, 500)]]
    stations = spark.createDataFrame(rows, "x double, y double, latitude double, longitude double")
    square = (-1.0, -1.0, 102.0)
    land = {(r.longitude, r.latitude): r.area for r in land_by_station(station_tiles(stations, *square, few=4), zones, *square).collect()}
    assert len(land) == 4 and all(a == pytest.approx(2400) for a in land.values())
