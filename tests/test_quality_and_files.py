"""Quality checks and raw-file readers on made-up rows with odd values."""

import io
import os
import zipfile

from pyspark.sql import functions as F

from velozone.operators import quality as qual
from velozone.sources import csv_text as csvt
from velozone.sources.tables import SCHEMAS


def _lines(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["trip_file_lines"])


def test_late_rows_per_file(spark):
    import datetime as dt
    rows = [("yellow_tripdata_2015-03.csv", 1, dt.datetime(2015, 2, 28, 23, 59)),
            ("yellow_tripdata_2015-03.csv", 2, dt.datetime(2015, 3, 1, 0, 0)),
            ("yellow_tripdata_2015-03.csv", 2, dt.datetime(2015, 3, 1, 0, 0)),
            ("yellow_tripdata_2015-03.csv", 3, dt.datetime(2015, 4, 1, 0, 0)),
            ("yellow_tripdata_2015-03.csv", 4, None),
            ("oddname.csv", 1, dt.datetime(2015, 4, 1, 0, 0))]
    df = spark.createDataFrame(rows, "source_file string, line_no bigint, row_time timestamp_ntz")
    out = {r.source_file: r for r in qual.late_trip_rows(df).collect()}
    r = out["yellow_tripdata_2015-03.csv"]
    assert (r.file_month, r.rows, r.late, r.early, r.missing) == ("2015-03", 4, 1, 1, 1)
    assert (out["oddname.csv"].file_month, out["oddname.csv"].late, out["oddname.csv"].early) == ("", 0, 0)


def test_duplicate_rows_counts_extra_copies(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("a", 1), ("a", 2), ("b", 1)], "source_file string, line_no bigint")
    out = qual.duplicate_trip_rows(df, "t").collect()
    assert [(r.table_name, r.source_file, r.rows, r.distinct_lines, r.extra_copies) for r in out] == [("t", "a", 4, 2, 2)]


def test_trip_quarantine_rules_in_order(spark):
    cols = SCHEMAS["taxi_point_rows"].fieldNames()
    def row(f, n, plon, plat, dlon, dlat):
        base = dict.fromkeys(cols)
        base.update(source_file=f, line_no=n, pickup_longitude=plon, pickup_latitude=plat,
                    dropoff_longitude=dlon, dropoff_latitude=dlat)
        return tuple(base[c] for c in cols)
    f = "green_tripdata_2014-01.csv"
    rows = [row("bad.csv", 1, -73.9, 40.7, -73.9, 40.7), row(f, 1, None, 40.7, -73.9, None),
            row(f, 2, 0.0, 0.0, 0.0, 0.0), row(f, 3, 0.0, 0.0, -73.9, 40.7), row(f, 3, 0.0, 0.0, -73.9, 40.7),
            row(f, 4, None, None, -73.9, 40.7)]
    df = spark.createDataFrame(rows, SCHEMAS["taxi_point_rows"])
    out = {(r.source_file, r.line_no): r.reason for r in qual.coord_trip_reasons(df).collect()}
    assert out == {("bad.csv", 1): "no_month", (f, 1): "no_end", (f, 2): "outside", (f, 3): None, (f, 4): None}


def test_bike_quarantine_rules(spark):
    cols = SCHEMAS["bike_rides"].fieldNames()
    def row(n, start, stop, sid, eid, slat=40.7, slon=-73.9):
        base = dict.fromkeys(cols)
        base.update(source_file="201601-bikeshare-tripdata.csv", line_no=n, starttime=start, stoptime=stop,
                    start_station_id=sid, end_station_id=eid, start_station_latitude=slat,
                    start_station_longitude=slon, end_station_latitude=40.71, end_station_longitude=-73.95)
        return tuple(base[c] for c in cols)
    rows = [row(1, "2/30/2016 10:00", "3/1/2016 10:00", 1, 2), row(2, "1/2/2016 10:00:00", "1/2/2016 09:00:00", 1, 2),
            row(3, "2016-01-02 10:00:00", "2016-01-02 10:10:00.5", None, 2), row(4, "1/2/2016 10:00", "1/2/2016 10:05", 1, 2, 0.0, 0.0),
            row(5, "1/2/2016 10:00", "1/2/2016 10:05", 1, 2), row(6, "NULL", "1/2/2016 10:05", 1, 2)]
    df = spark.createDataFrame(rows, SCHEMAS["bike_rides"])
    out = {r.line_no: r.reason for r in qual.bike_ride_reasons(df).collect()}
    assert out == {1: "bad_time", 2: "reversed", 3: "no_station", 4: "off_map", 5: None, 6: "bad_time"}


YELLOW = "landing/d1/yellow_tripdata_2017-03.csv"
GREEN = "landing/d 2/green_tripdata_2019-12.csv"


def _file_rows():
    # Made-up delivered lines covering padding, NULL, decimals, short and long rows.
    y = ["VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,trip_distance,RatecodeID,"
         "store_and_fwd_flag,PULocationID,DOLocationID",
         "1,2017-03-01 00:00:00,2017-03-01 00:10:00,1,1.5,1,N,  12 ,13",
         "", "2,2017-03-01 00:00:00,2017-03-01 00:10:00,1,1.5,1,N,NULL,12.0,extra,fields",
         "1,2017-03-01 00:00:00", "   "]
    g = ["VendorID,lpep_pickup_datetime,lpep_dropoff_datetime,store_and_fwd_flag,RatecodeID,PULocationID,DOLocationID",
         "2,2019-12-01 00:00:00,2019-12-01 00:05:00,N,1,7,abc"]
    rows = [(None, YELLOW, i + 1, line) for i, line in enumerate(y)]
    rows += [(None, GREEN, i + 1, line) for i, line in enumerate(g)]
    rows += [(None, "landing/d3/yellow_tripdata_2016-06.csv", 1, "h"), (None, "landing/d3/yellow_tripdata_2016-06.csv", 2, "1,2,3,4,5,6,7,8,9")]
    rows += [("x/201601-bikeshare-tripdata.zip", "201601-bikeshare-tripdata.csv", 1, '"tripduration","starttime"'),
             ("x/201601-bikeshare-tripdata.zip", "201601-bikeshare-tripdata.csv", 2, '300,"1/1/2016 00:00:41"'),
             ("x/201601-bikeshare-tripdata.zip", "__MACOSX/._201601-bikeshare-tripdata.csv", 1, "junk"),
             ("x/201307-201402-bikeshare-tripdata.zip", "201307-201402-bikeshare-tripdata.csv", 1, "a,b"),
             ("x/201601-bikeshare-tripdata.zip", "readme.txt", 1, "hello")]
    return rows


def test_scan_trip_csv_is_positional_and_field_tolerant(spark):
    out = {(r.path, r.line_no): (r.month, r.pickup_zone_id, r.dropoff_zone_id)
           for r in csvt.scan_trip_csv(_lines(spark, _file_rows())).collect()}
    assert out == {(YELLOW, 2): ("2017-03", 12, 13), (YELLOW, 4): ("2017-03", None, None),
                   (YELLOW, 5): ("2017-03", None, None), (GREEN, 2): ("2019-12", 7, None)}


def test_archive_member_selection_and_extraction(spark):
    lines = _lines(spark, _file_rows())
    sel = {(r.archive, r.member): r.selected for r in csvt.select_archive_members(lines).collect()}
    assert sel == {("x/201601-bikeshare-tripdata.zip", "201601-bikeshare-tripdata.csv"): True,
                   ("x/201601-bikeshare-tripdata.zip", "__MACOSX/._201601-bikeshare-tripdata.csv"): False,
                   ("x/201307-201402-bikeshare-tripdata.zip", "201307-201402-bikeshare-tripdata.csv"): False,
                   ("x/201601-bikeshare-tripdata.zip", "readme.txt"): False}
    ext = csvt.extract_trip_archives(lines).collect()
    assert sorted(r.line_no for r in ext) == [1, 2]


def test_inventory_profile_and_drift(spark):
    lines = _lines(spark, _file_rows())
    inv = {r.path: r for r in csvt.trip_file_inventory(lines).collect()}
    y = inv[YELLOW]
    assert (y.width, y.lines, y.blank, y.short, y.long) == (9, 6, 2, 1, 1)
    prof = {(r.path, r.position): (r.name, r.type) for r in csvt.profile_csv_schemas(lines).collect()}
    assert prof[(YELLOW, 0)] == ("VendorID", "int")
    assert prof[(YELLOW, 4)] == ("trip_distance", "double")
    assert prof[(YELLOW, 1)] == ("tpep_pickup_datetime", "timestamp")
    assert prof[(YELLOW, 7)] == ("PULocationID", "string")  # "NULL" is a present, non-numeric value
    assert prof[(YELLOW, 8)] == ("DOLocationID", "double")
    assert prof[("201601-bikeshare-tripdata.csv", 1)] == ("starttime", "timestamp")
    assert ("__MACOSX/._201601-bikeshare-tripdata.csv", 0) not in prof
    drift = {(r.family, r.header): r for r in csvt.schema_drift_report(lines).collect()}
    assert drift[("bike", "tripduration,starttime")].first_month == "2016-01"
    assert drift[("yellow", "h")].files == 1


def test_read_zip_archives_from_real_files(spark, tmp_dir):
    path = os.path.join(tmp_dir, "201601-bikeshare-tripdata.zip")
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("201601-bikeshare-tripdata.csv", "a,b\r\n1,2\r\n\r\n3,4\r\n")
        zf.writestr("__MACOSX/._201601-bikeshare-tripdata.csv", b"\x00\x01junk")
    lines = csvt.read_zip_archives(spark, path)
    rows = sorted((r.path, r.line_no, r.line) for r in lines.collect())
    assert ("201601-bikeshare-tripdata.csv", 3, "") in rows
    assert [r for r in rows if r[0] == "201601-bikeshare-tripdata.csv"] == [
        ("201601-bikeshare-tripdata.csv", 1, "a,b"), ("201601-bikeshare-tripdata.csv", 2, "1,2"),
        ("201601-bikeshare-tripdata.csv", 3, ""), ("201601-bikeshare-tripdata.csv", 4, "3,4")]
    used = csvt.extract_trip_archives(lines.withColumn("archive", F.lit(path)))
    assert used.count() == 4


def test_saved_search_responses_read_from_json_files(spark, tmp_dir):
    import json

    from velozone.sources.businesses import read_search_responses_json, scan_business_hits
    # Made-up search responses for the test.
    docs = [
        {"response_id": 1, "fetched_at": "2020-06-01T10:00:00", "request": {"latitude": 40.7, "longitude": -73.9},
         "businesses": [{"id": "a", "distance": 10.5, "rating": 4.5, "review_count": 3,
                         "coordinates": {"latitude": 40.7001, "longitude": -73.9001}},
                        {"id": "b", "distance": None, "rating": 3.0, "review_count": 1, "coordinates": None}]},
        {"response_id": 2, "fetched_at": "2020-06-01T10:00:01", "request": {"latitude": 40.7, "longitude": -73.9},
         "error": {"code": "TOO_MANY_REQUESTS_PER_SECOND", "description": "slow down"}},
        {"response_id": 3, "fetched_at": "2020-06-01T10:00:02", "request": {"latitude": 40.7, "longitude": -73.9},
         "businesses": []},
    ]
    with open(os.path.join(tmp_dir, "responses.json"), "w") as fh:
        fh.write("\n".join(json.dumps(d) for d in docs))
    responses = read_search_responses_json(spark, tmp_dir, SCHEMAS["search_responses"])
    hits = {(r.response_id, r.position): r for r in scan_business_hits(responses).collect()}
    assert set(hits) == {(1, 0), (1, 1)}
    assert hits[(1, 0)].latitude == 40.7001 and hits[(1, 1)].latitude is None and hits[(1, 1)].distance is None
