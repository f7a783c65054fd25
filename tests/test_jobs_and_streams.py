"""Stored-layer jobs and streaming jobs: replacement, idempotence, restarts."""

import os

from pyspark.sql import functions as F

from velozone.plans import catalog
from velozone.plans import jobs
from velozone.plans.layers import Layers
from velozone.sinks.tables import content_digest, read_back, replace_partitions, replace_table
from velozone.sources.tables import Inputs, SCHEMAS
from velozone.streaming import visits as sv


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_refresh_twice_gives_identical_tables(spark, sf_small, tmp_dir):
    wh = jobs.Warehouse(tmp_dir)
    inputs = Inputs(spark, sf_small)
    first = jobs.refresh_all_layers(spark, inputs, wh).toPandas()
    layers = {t: spark.read.parquet(wh.path(l, t)).toPandas() for l, t in
              [("statistics", "taxi_zone_months"), ("geo_joined", "station_zones"), ("production", "zone_geojson")]}
    second = jobs.refresh_all_layers(spark, inputs, wh).toPandas()
    assert first.equals(second)
    for (l, t) in [("statistics", "taxi_zone_months"), ("geo_joined", "station_zones"), ("production", "zone_geojson")]:
        again = spark.read.parquet(wh.path(l, t)).toPandas()
        cols = list(again.columns)
        assert again.sort_values(cols).reset_index(drop=True).equals(
            layers[t][cols].sort_values(cols).reset_index(drop=True))
    direct = catalog.zone_stats(spark, sf_small).toPandas()
    assert direct.sort_values("zone_id").reset_index(drop=True).equals(first.sort_values("zone_id").reset_index(drop=True))
    stored = spark.read.parquet(wh.path("production", "zone_geojson")).collect()
    assert [r.zone_id for r in stored] == sorted(r.zone_id for r in stored)


def test_replace_table_drops_old_partitions(spark, tmp_dir):
    path = os.path.join(tmp_dir, "t")
    old = spark.createDataFrame([("2019-01", 1, 5), ("2019-02", 1, 6)], "month string, zone_id int, visits bigint")
    new = spark.createDataFrame([("2019-02", 2, 1), ("", 3, 2)], "month string, zone_id int, visits bigint")
    replace_table(old, path, ["month"])
    replace_table(new, path, ["month"])
    assert _same(read_back(spark, path, partition_by=["month"]).select(*new.columns), new)
    replace_partitions(spark.createDataFrame([("2019-02", 9, 9)], "month string, zone_id int, visits bigint"), path, ["month"])
    got = {tuple(r) for r in read_back(spark, path, partition_by=["month"]).select("month", "zone_id", "visits").collect()}
    assert got == {("2019-02", 9, 9), ("", 3, 2)}


def test_staging_tables_read_back_as_written(spark, sf_small, tmp_dir):
    wh, inputs = jobs.Warehouse(tmp_dir), Inputs(spark, sf_small)
    report = {r.table_name: r for r in jobs.write_staging_tables(spark, inputs, wh).collect()}
    expected = {"stations": catalog.stations, "station_visits": catalog.station_visits,
                "grid_visits": catalog.grid_visits, "zone_id_visits": catalog.zone_id_visits}
    assert set(report) == set(expected)
    for name, query in expected.items():
        fresh = query(spark, sf_small)
        stored = read_back(spark, wh.path("staging", name), partition_by=["month"]).select(*fresh.columns)
        assert report[name].identical and report[name].rows == fresh.count() and _same(stored, fresh)


def test_content_digest_notices_changed_and_repeated_rows(spark):
    digest = lambda rows: spark.createDataFrame(rows, "a int, b string").agg(*content_digest(["a", "b"])).first()
    rows = [(1, "x"), (2, None), (2, None)]
    assert digest(rows) == digest(rows[::-1])
    assert len({digest(r) for r in (rows, rows[:2], [(1, "x"), (1, "x"), (2, None)], [(1, "y"), *rows[1:]], [])}) == 5


def test_geometry_tables_keep_zones_and_store_rejects(spark, sf_small, tmp_dir):
    inputs, wh = Inputs(spark, sf_small), jobs.Warehouse(tmp_dir)
    shapes = inputs.zone_shapes
    bad = shapes.limit(1).withColumns({"shape_type": F.lit("Point"), "objectid": F.lit(999).cast(shapes.schema["objectid"].dataType)})
    stored = jobs.prepare_zone_table(spark, shapes.unionByName(bad), wh)
    assert stored.schema == jobs.ZONE_TABLE
    assert _same(stored, jobs.write_geometry_tables(spark, inputs, jobs.Warehouse(f"{tmp_dir}/clean")))
    assert stored.count() == shapes.count()
    assert [r.zone_id for r in spark.read.parquet(wh.path("staging", "zone_rejects")).collect()] == [999]
    points = spark.read.parquet(f"{tmp_dir}/clean/staging/businesses")
    assert points.where("geometry.x = longitude AND geometry.y = latitude").count() == points.count() > 0


def test_venue_merge_in_any_batches_equals_latest(spark, sf_small, tmp_dir):
    directory = Inputs(spark, sf_small).venue_directory
    expected = catalog.venue_latest_versions(spark, sf_small)
    parts = directory.randomSplit([1.0, 1.0, 1.0], seed=4)
    root = os.path.join(tmp_dir, "venues")
    for batch in reversed(parts):
        out = jobs.merge_venue_directory(spark, batch, root)
    assert _same(out, expected)
    again = jobs.merge_venue_directory(spark, parts[0], root)
    assert _same(again, expected)


def test_incremental_refresh_equals_full_rebuild(spark, sf_small, tmp_dir):
    layers = Layers(spark, sf_small)
    inputs = layers.inputs
    files = [r.source_file for r in inputs.taxi_zone_rows.select("source_file").distinct().orderBy("source_file")
             .limit(3).collect()]

    class Before:
        def __getattr__(self, name):
            return getattr(inputs, name).where(~F.col("source_file").isin(files))

    path = os.path.join(tmp_dir, "tzm")
    jobs.replace_layer_table(spark, jobs.taxi_zone_months_for(Before(), layers.zones), path)
    jobs.incremental_month_refresh(spark, inputs, layers.zones, path, files)
    out = jobs.incremental_month_refresh(spark, inputs, layers.zones, path, files)
    assert _same(out, layers.taxi_zone_months.select("month", "zone_id", "visits"))


def _deliver(df, folder, key_mod, which):
    df.where(F.pmod(F.xxhash64("source_file"), F.lit(key_mod)).isin(list(which))).write.mode("append").parquet(folder)


def test_station_visit_stream_survives_restart_and_repeats(spark, sf_small, tmp_dir):
    rides = Inputs(spark, sf_small).bike_rides
    landing, result, ckpt = (os.path.join(tmp_dir, x) for x in ("landing", "result", "ckpt"))
    _deliver(rides, landing, 3, [0])
    sv.start_station_visits_stream(spark, landing, result, ckpt, max_files_per_trigger=1).awaitTermination()
    _deliver(rides, landing, 3, [1, 2])
    _deliver(rides, landing, 3, [0])             # the first delivery arrives again
    sv.start_station_visits_stream(spark, landing, result, ckpt, max_files_per_trigger=2).awaitTermination()
    got = sv.read_count_table(spark, result).select("month", "station_id", "visits")
    assert _same(got, catalog.station_visits(spark, sf_small))


def test_trip_landing_is_exactly_once(spark, sf_small, tmp_dir):
    rows = Inputs(spark, sf_small).taxi_zone_rows
    landing, landed, ckpt = (os.path.join(tmp_dir, x) for x in ("landing", "landed", "ckpt"))
    _deliver(rows, landing, 2, [0])
    sv.start_trip_landing_stream(spark, landing, landed, ckpt).awaitTermination()
    _deliver(rows, landing, 2, [0, 1])
    sv.start_trip_landing_stream(spark, landing, landed, ckpt).awaitTermination()
    out = spark.read.parquet(landed)
    assert out.count() == rows.select("source_file", "line_no").distinct().count()
    assert out.select("source_file", "line_no").distinct().count() == out.count()
    assert any(p.startswith("month=") for p in os.listdir(landed))


def test_hourly_pickups_close_hours_after_the_watermark(spark, tmp_dir):
    import datetime as dt
    cols = SCHEMAS["taxi_zone_rows"].fieldNames()

    def row(line, ts, zone):
        base = dict.fromkeys(cols)
        base.update(source_file="yellow_tripdata_2019-01.csv", line_no=line, pickup_datetime=ts, pu_location_id=zone)
        return tuple(base[c] for c in cols)
    landing, out, ckpt = (os.path.join(tmp_dir, x) for x in ("landing", "out", "ckpt"))
    # Made-up trips for the test.
    first = [row(1, dt.datetime(2019, 1, 1, 8, 5), 10), row(2, dt.datetime(2019, 1, 1, 8, 50), 10),
             row(2, dt.datetime(2019, 1, 1, 8, 50), 10), row(3, dt.datetime(2019, 1, 1, 9, 1), 11)]
    spark.createDataFrame(first, SCHEMAS["taxi_zone_rows"]).write.mode("append").parquet(landing)
    sv.start_hourly_pickups_stream(spark, landing, out, ckpt).awaitTermination()
    # Moves the watermark to 2019-01-02 12:00.
    spark.createDataFrame([row(4, dt.datetime(2019, 1, 3, 12, 0), 10)],
                          SCHEMAS["taxi_zone_rows"]).write.mode("append").parquet(landing)
    sv.start_hourly_pickups_stream(spark, landing, out, ckpt).awaitTermination()
    # The first row arrives after its hour closed and still counts there; the second pushes the watermark on.
    spark.createDataFrame([row(5, dt.datetime(2019, 1, 1, 8, 30), 10), row(6, dt.datetime(2019, 1, 5, 0, 0), 10)],
                          SCHEMAS["taxi_zone_rows"]).write.mode("append").parquet(landing)
    sv.start_hourly_pickups_stream(spark, landing, out, ckpt).awaitTermination()
    spark.createDataFrame([row(7, dt.datetime(2019, 1, 8, 0, 0), 10)],
                          SCHEMAS["taxi_zone_rows"]).write.mode("append").parquet(landing)
    sv.start_hourly_pickups_stream(spark, landing, out, ckpt).awaitTermination()
    got = {(r.zone_id, r.hour_start.hour, r.hour_start.day): r.pickups for r in sv.read_hourly_pickups(spark, out).collect()}
    assert got[(10, 8, 1)] == 3 and got[(11, 9, 1)] == 1
    assert (10, 12, 3) in got and (10, 0, 5) in got


def test_interrupted_refresh_rerun_matches_a_clean_run(spark, sf_small, tmp_dir):
    inputs = Inputs(spark, sf_small)
    clean = jobs.Warehouse(os.path.join(tmp_dir, "clean"))
    broken = jobs.Warehouse(os.path.join(tmp_dir, "broken"))
    expected = jobs.refresh_all_layers(spark, inputs, clean)
    # A run that stopped after the staging layer, with a stale statistics table left behind.
    jobs.prepare_zone_table(spark, inputs.zone_shapes, broken)
    jobs.reduce_trip_files(spark, inputs, broken)
    replace_table(spark.createDataFrame([("1999-01", 1, 5)], "month string, zone_id int, visits bigint"),
                  broken.path("statistics", "taxi_zone_months"), ["month"])
    got = jobs.refresh_all_layers(spark, inputs, broken)
    assert _same(got, expected)
    for layer, table in [("statistics", "taxi_zone_months"), ("geo_joined", "grid_zone_visits"),
                         ("staging", "stations"), ("production", "zone_geojson")]:
        a = spark.read.parquet(broken.path(layer, table))
        b = spark.read.parquet(clean.path(layer, table))
        assert _same(a, b.select(*a.columns))


def test_landing_keeps_each_trip_once_over_replays_and_empty_batches(spark, tmp_dir):
    schema, folder = "source_file string, line_no long, month string", os.path.join(tmp_dir, "landed")
    # Made-up deliveries: none, then a file without a month in its name, then a repeat of it with one new line.
    deliveries = [[], [("x.csv", 1, ""), ("x.csv", 1, ""), (None, 1, None)], [("x.csv", 1, ""), ("x.csv", 2, ""), (None, 1, None)]]
    for number in (0, 1, 1, 2, 2):
        new = sv.land_new_trips(spark.createDataFrame(deliveries[number], schema), number, folder)
        assert {tuple(r) for r in new.collect()} == [set(), {("x.csv", 1, ""), (None, 1, None)}, {("x.csv", 2, "")}][number]
    assert spark.read.parquet(folder).count() == 3
