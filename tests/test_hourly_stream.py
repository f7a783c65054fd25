"""Hourly pickups do not depend on how many files one trigger takes; the rows are made up for the test."""

from datetime import datetime, timedelta

from velozone.sources.tables import SCHEMAS
from velozone.streaming.visits import read_hourly_pickups, start_hourly_pickups_stream


def test_same_hours_with_one_or_eight_files_per_trigger(spark, tmp_dir):
    names = SCHEMAS["taxi_zone_rows"].fieldNames()
    for month in (1, 2, 3, 4):
        start, file = datetime(2018, month, 1), f"yellow_tripdata_2018-{month:02d}.csv"
        times = [start + timedelta(hours=9 * k) for k in range(75)] + [start - timedelta(days=40), start + timedelta(days=45), start - timedelta(hours=3)]
        rows = [{"source_file": file, "line_no": i, "pickup_datetime": t, "pu_location_id": 7} for i, t in enumerate(times)]
        rows.append(rows[5])
        spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SCHEMAS["taxi_zone_rows"]).coalesce(1) \
            .write.mode("append").parquet(f"{tmp_dir}/landing")
    results = []
    for files in (1, 8):
        out = f"{tmp_dir}/out{files}"
        start_hourly_pickups_stream(spark, f"{tmp_dir}/landing", out, f"{tmp_dir}/state{files}", max_files_per_trigger=files).awaitTermination()
        results.append(sorted(map(str, read_hourly_pickups(spark, out).collect())))
    assert results[0] == results[1] and len(results[0]) > 290
    # Of 4 * 78 trips, only those in the last day before the latest pickup are in hours still open.
    assert read_hourly_pickups(spark, f"{tmp_dir}/out1").groupBy().sum("pickups").first()[0] == 4 * 78 - 1
