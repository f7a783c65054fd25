"""Results follow the input folders, also when files arrive while a session lives."""

import os
import re
import shutil

import pytest

from velozone.plans import catalog, jobs
from velozone.sources.tables import Inputs

TABLES = ["taxi_point_rows", "taxi_zone_rows", "fhv_pickup_rows", "bike_rides", "zone_shapes", "search_responses"]


@pytest.mark.parametrize("name", ["zone_stats", "bike_zone_months", "grid_zone_visits"])
def test_new_files_count_at_once(spark, sf_small, tmp_dir, name):
    query = getattr(catalog, name)
    for table in TABLES:  # the first half of every trip table, then all of it
        os.makedirs(f"{tmp_dir}/{table}.parquet")
        rows = spark.read.parquet(f"{sf_small}/{table}.parquet")
        if "line_no" in rows.columns:
            rows = rows.where("pmod(xxhash64(source_file), 2) = 0")
        rows.coalesce(1).write.mode("append").parquet(f"{tmp_dir}/{table}.parquet")
    before = query(spark, tmp_dir).collect()
    for table in TABLES[:4]:
        rest = spark.read.parquet(f"{sf_small}/{table}.parquet").where("pmod(xxhash64(source_file), 2) = 1")
        rest.coalesce(1).write.parquet(f"{tmp_dir}/new-{table}")
        for file in os.listdir(f"{tmp_dir}/new-{table}"):
            if file.endswith(".parquet"):
                shutil.copy(f"{tmp_dir}/new-{table}/{file}", f"{tmp_dir}/{table}.parquet/")
    after = query(spark, tmp_dir).collect()
    assert sorted(map(str, after)) == sorted(map(str, query(spark, sf_small).collect())) != sorted(map(str, before))


def test_grid_points_read_their_trips_once(spark, sf_small):
    result = catalog.grid_zone_visits(spark, sf_small)
    result.collect()
    final = result._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert len(re.findall(r"FileScan parquet [^\n]*taxi_point_rows", final)) == 1


def test_refresh_drops_a_month_that_lost_its_visits(spark, sf_small, tmp_dir):
    inputs, zones = Inputs(spark, sf_small), catalog.prepare_zone_table(spark, sf_small)
    path = f"{tmp_dir}/months"
    stored = spark.createDataFrame([("2031-01", 5, 9), ("2031-02", 6, 1)], jobs.MONTH_ZONE_VISITS)
    jobs.replace_layer_table(spark, stored, path)
    for _ in range(2):
        got = jobs.incremental_month_refresh(spark, inputs, zones, path, ["yellow_tripdata_2031-01.csv"])
        assert [tuple(r) for r in got.collect()] == [("2031-02", 6, 1)]
