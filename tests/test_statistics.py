"""Zone statistics and reports on small hand-built tables."""

import pytest
from pyspark.sql import functions as F
from velozone.operators import statistics as st
from velozone.plans import catalog


def test_running_peak_counts_stations_and_sorts_null_month_last(spark):
    rows = [("2019-01", 1, 10, 5), ("2019-01", 1, 11, 1), ("2019-02", 1, 10, 2), ("2019-03", 1, 10, 1),
            ("2019-03", 1, 11, 1), ("2019-03", 1, 12, 1), (None, 1, 10, 4), ("2019-02", 2, 10, 7)]
    svz = spark.createDataFrame(rows, "month string, zone_id int, station_id int, visits bigint")
    out = {(r.month, r.zone_id): r for r in st.running_peak_stations(svz).collect()}
    assert (out[("2019-01", 1)].active_stations, out[("2019-01", 1)].peak_stations) == (2, 2)
    assert (out[("2019-02", 1)].active_stations, out[("2019-02", 1)].peak_stations) == (1, 2)
    assert out[("2019-03", 1)].peak_stations == 3
    assert (out[(None, 1)].active_stations, out[(None, 1)].peak_stations) == (1, 3)
    assert out[("2019-02", 2)].visits == 7


def test_peak_never_falls_on_real_data(spark, sf_mid):
    peaks = catalog.running_peak_stations(spark, sf_mid).toPandas()
    for _, g in peaks.sort_values("month", na_position="last").groupby("zone_id"):
        assert (g.peak_stations.diff().dropna() >= 0).all()
        assert (g.peak_stations >= g.active_stations).all()


def test_taxi_months_add_overlapping_eras(spark):
    grid = spark.createDataFrame([("2015-01", 1, 3), ("2015-01", 2, 1)], "month string, zone_id int, visits bigint")
    ids = spark.createDataFrame([("2015-01", 1, 4), ("2017-01", 1, 2)], "month string, zone_id int, visits bigint")
    out = {(r.month, r.zone_id): r.visits for r in st.taxi_zone_months(grid, ids).collect()}
    assert out == {("2015-01", 1): 7, ("2015-01", 2): 1, ("2017-01", 1): 2}


def test_month_change_skips_gaps(spark):
    taxi = spark.createDataFrame([("2019-01", 1, 10), ("2019-04", 1, 15), ("2019-05", 1, 0), ("2019-06", 1, 3)],
                                 "month string, zone_id int, visits bigint")
    out = {r.month: r for r in st.zone_month_change(taxi).collect()}
    assert out["2019-01"].prev_month is None and out["2019-01"].growth is None
    assert (out["2019-04"].prev_month, out["2019-04"].change, out["2019-04"].growth) == ("2019-01", 5, 0.5)
    assert out["2019-06"].growth is None and out["2019-06"].change == 3


def test_borough_rollup_levels(spark):
    taxi = spark.createDataFrame([("2019-01", 1, 10), ("2019-02", 1, 5), ("2019-01", 2, 1)],
                                 "month string, zone_id int, visits bigint")
    zones = spark.createDataFrame([(1, "X"), (2, "Y")], "zone_id int, borough string")
    out = {(r.borough, r.month, r.level): r.visits for r in st.borough_month_rollup(taxi, zones).collect()}
    assert out[("X", "2019-01", 0)] == 10 and out[("X", None, 1)] == 15
    assert out[(None, "2019-01", 2)] == 11 and out[(None, None, 3)] == 16


def test_zone_stats_can_total_bike_months_on_their_own(spark):
    zones = spark.createDataFrame([(1, "A", "X")], "zone_id int, zone_name string, borough string")
    taxi = spark.createDataFrame([("2019-01", 1, 10)], "month string, zone_id int, visits bigint")
    bike = spark.createDataFrame([("2019-01", 1, 2, 3), ("2019-03", 1, 9, 100)],
                                 "month string, zone_id int, stations bigint, visits bigint")
    biz = spark.createDataFrame([], "zone_id int, avg_rating double, sum_reviews bigint, weighted_sum_reviews double")
    row = st.zone_stats(zones, st.align_zone_months(taxi, bike), biz, bike_months=bike).first()
    assert (row.taxi_visits, row.bike_visits, row.bike_stations) == (10, 103, 9)
