"""Physical plans: hash joins only, no Python on the hot path, one scan per reduction, pushed-down pruning."""

import re

import pytest

from velozone.plans import catalog

BAD = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    "points_in_zones", "nearest_businesses", "business_coverage_counts", "nearest_station_to_centroid",
    "zone_stats", "taxi_zone_months", "bike_zone_months", "approx_pickup_heavy_hitters", "zone_demand_clusters",
    "zone_adjacency", "station_walk_coverage", "borough_month_rollup"])
def test_no_nested_loops_or_python(spark, sf_small, name):
    plan = _plan(getattr(catalog, name)(spark, sf_small))
    assert not [b for b in BAD if b in plan]


@pytest.mark.parametrize("name,table", [("grid_visits", "taxi_point_rows"), ("station_visits", "bike_rides"),
                                        ("zone_id_visits", "taxi_zone_rows"), ("stations", "bike_rides")])
def test_each_reduction_scans_its_trips_once_with_pruned_columns(spark, sf_small, name, table):
    plan = _plan(getattr(catalog, name)(spark, sf_small))
    scans = re.findall(rf"FileScan parquet [^\n]*{table}\.parquet[^\n]*", plan)
    assert len(scans) == 1
    columns = re.match(r"FileScan parquet \[([^\]]*)\]", scans[0]).group(1)
    assert len(columns.split(",")) <= 8


def test_top_k_is_limited_per_task_before_the_shuffle(spark, sf_small):
    plan = _plan(catalog.nearest_businesses(spark, sf_small))
    assert plan.count("WindowGroupLimit") >= 2
