"""Planning of the bike network against brute force and held-out months."""

import numpy as np
import pytest

from velozone.operators import planning
from velozone.plans import catalog

RIDE = ("source_file string, line_no long, starttime string, stoptime string, "
        "start_station_id int, end_station_id int")


def test_dock_needs_follow_the_balance_of_each_day(spark):
    rides = [("a.csv", 1, "2015-01-01 08:00:00", "2015-01-01 09:00:00", 1, 2),
             ("a.csv", 1, "2015-01-01 08:00:00", "2015-01-01 09:00:00", 1, 2),   # delivered twice
             ("a.csv", 2, "2015-01-01 08:30:00", "2015-01-01 10:00:00", 1, 1),
             ("a.csv", 3, "2015-01-01 09:00:00", "2015-01-02 00:10:00", 2, 2),   # leaves as the first arrives
             ("a.csv", 4, "NULL", "1/2/2015 0:10", 1, None)]
    got = {r.station_id: tuple(r)[1:] for r in planning.station_dock_needs(spark.createDataFrame(rides, RIDE)).collect()}
    assert got == {1: (1, 2, 0, 2), 2: (2, 0, 1, 1)}


def _metres(lat1, lon1, lat2, lon2):
    lat1, lon1, lat2, lon2 = map(np.radians, (lat1, lon1, lat2, lon2))
    h = np.sin((lat2 - lat1) / 2) ** 2 + np.cos(lat1) * np.cos(lat2) * np.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371008.8 * np.arcsin(np.sqrt(h))


def test_new_sites_match_a_greedy_search_over_all_pairs(spark, sf_mid):
    placed = catalog.points_in_zones(spark, sf_mid).toPandas().groupby(["longitude", "latitude"]).zone_id.min()
    visits = catalog.grid_visits(spark, sf_mid).toPandas().groupby(["longitude", "latitude"]).visits.sum()
    points = placed.to_frame().join(visits).reset_index().sort_values(["longitude", "latitude"])
    lon, lat = points.longitude.values, points.latitude.values
    stations = catalog.stations(spark, sf_mid).toPandas()
    near = _metres(lat[:, None], lon[:, None], lat, lon) <= 300
    free = ~(_metres(lat[:, None], lon[:, None], stations.latitude.values, stations.longitude.values) <= 300).any(axis=1)
    expected = []
    for rank in range(1, 16):
        gain = near @ np.where(free, points.visits.values, 0)
        best = int(np.argmax(gain))
        expected.append((rank, lon[best], lat[best], points.zone_id.values[best], gain[best]))
        free &= ~near[best]
    assert [tuple(r) for r in catalog.next_station_sites(spark, sf_mid).collect()] == expected


def test_site_search_ends_when_all_demand_is_served(spark):
    points = spark.createDataFrame([(-74.0, 40.7, 5, 1), (-73.99, 40.7, 5, 2), (-73.98, 40.7, 9, 2)],
                                   "longitude double, latitude double, visits long, zone_id int")
    station = spark.createDataFrame([(7, 40.7, -73.98)], "station_id int, latitude double, longitude double")
    sites = planning.next_station_sites(spark, planning.site_candidates(points, station))
    assert [tuple(r) for r in sites.collect()] == [(1, -74.0, 40.7, 1, 5), (2, -73.99, 40.7, 2, 5)]


@pytest.mark.parametrize("which", ["sf_small", "sf_mid", "odd_dir"])
def test_forecast_beats_the_mean_of_the_held_out_year(spark, request, which):
    got = catalog.zone_month_bike_forecast(spark, request.getfixturevalue(which)).toPandas()
    held_out = got[got.split == "test"]
    assert got.groupby("month").zone_id.nunique().nunique() == 1 and got.month.nunique() == 13
    assert got[got.split == "forecast"].bike_visits.isna().all()
    assert np.isfinite(got.predicted_bike_visits).all() and (got.predicted_bike_visits >= 0).all()
    actual = held_out.bike_visits.astype(float)
    assert ((held_out.predicted_bike_visits - actual) ** 2).sum() < ((actual.mean() - actual) ** 2).sum()
