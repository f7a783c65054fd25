"""Trips and rides read from delivered text by file name, with lines made up for the test."""

from pyspark.sql import functions as F

from velozone.functions.csv import split_fields
from velozone.plans import jobs
from velozone.sources.csv_text import scan_trip_csv, write_members
from velozone.sources.layouts import delivered_trips

LINES = "archive string, path string, line_no bigint, line string"


def _lines(spark, files):
    return spark.createDataFrame([(a, p, i, text) for a, p, rows in files for i, text in enumerate(rows, 1)], LINES)


def test_every_layout_gives_its_ends(spark):
    files = {
        "a/yellow_tripdata_2014-05.csv": ("v,t,t,1,1.2, -73.98 ,40.75,1,N,-73.97,abc", ("2014-05", -73.98, 40.75, -73.97, None, None, None)),
        "a/green_tripdata_2013-08.csv": ("2,t,t,N,1,-73.9,40.7,-73.8", ("2013-08", -73.9, 40.7, -73.8, None, None, None)),
        "b c/yellow_tripdata_2017-03.csv": ('1,t,t,1,"1,5",1,N,  12 ,"13",1', ("2017-03", None, None, None, None, 12, 13)),
        "green_tripdata_2018-03_revised.csv": ("1,t,t,N,1,12.0,7", ("", None, None, None, None, None, 7)),
        "fhv_tripdata_2016-02.csv": ("B1,t,44", ("2016-02", None, None, None, None, 44, None)),
        "fhv_tripdata_2017-02.csv": ("B1,t,t,8,9", ("2017-02", None, None, None, None, 8, 9)),
        "fhv_tripdata_2018-02.csv": ("t,t,5,6,", ("2018-02", None, None, None, None, 5, 6)),
        "fhvhv_tripdata_2021-02.csv": ("H,B,t,t,NULL,101", ("2021-02", None, None, None, None, None, 101)),
    }
    other = ["yellow_tripdata_2016-02_revised.csv", "yellow_tripdata_2020-01.csv", "fhv_tripdata_2020-01.csv", "notes.csv"]
    lines = _lines(spark, [(None, p, ["header", "", row]) for p, (row, _) in files.items()]
                   + [(None, p, ["header", "1,2,3,4,5,6,7,8,9,10,11"]) for p in other] + [("x.zip", "fhv_tripdata_2017-02.csv", ["h", "1,2,3,4,5"])])
    got = {r["path"]: (r["line_no"], *r[2:]) for r in delivered_trips(lines).collect()}
    assert got == {p: (3, *want) for p, (_, want) in files.items()}


def test_fields_keep_quoted_commas_and_empties(spark):
    cases = {"a,b": ["a", "b"], ",": ["", ""], "": [""], 'x,"a,b",': ["x", '"a,b"', ""], 'a,"b,c': ["a", '"b,c'],
             "y" * 20000 + ",z": ["y" * 20000, "z"], ",".join("q" * 3000): ["q"] * 3000}
    rows = spark.createDataFrame([(c,) for c in cases], "line string")
    assert {r[0]: r[1] for r in rows.select("line", split_fields(F.col("line"))).collect()} == cases


def test_zone_scan_splits_at_every_comma(spark):
    lines = _lines(spark, [(None, "green_tripdata_2018-01.csv", ["h", '2,a,b,"N,x",1,7,8'])])
    assert scan_trip_csv(lines).select("pickup_zone_id", "dropoff_zone_id").first() == (1, 7)


def test_members_become_files_of_their_own(spark, tmp_dir):
    members = [("2016/a.zip", "trips.csv", ["h1", "", "x", "y"]), ("b.zip", "trips.csv", ["h2"]), ("b.zip", "in/more.csv", ["h3", "z"])]
    rows = _lines(spark, members).select("archive", F.col("path").alias("member"), "line_no", "line").orderBy(F.desc("line_no"))
    assert len(write_members(rows, f"{tmp_dir}/out")) == 3
    for archive, member, text in members:
        with open(f"{tmp_dir}/out/{archive.replace('/', '_')}/{member}") as file:
            assert file.read() == "".join(f"{line}\n" for line in text)


def test_delivered_text_reduces_to_staging_tables(spark, tmp_dir):
    ride = '300,"1/1/2016 00:00:41","2/1/2016 00:05:41",72,"W 52 St, 11 Ave",40.76,-73.99,79,"Franklin St",40.71,-74.0'
    lines = _lines(spark, [(None, "x/yellow_tripdata_2017-03.csv", ["h", "1,t,t,1,1,1,N,12,12"]),
                           (None, "y/yellow_tripdata_2017-03.csv", ["h", "1,t,t,1,1,1,N,12,264"]),
                           (None, "yellow_tripdata_2014-05.csv", ["h", "v,t,t,1,1.2,-73.9801,40.75,1,N,0,0"]),
                           ("201601-bikeshare-tripdata.zip", "201601.csv", ["h", ride])])
    got = jobs.reduce_delivered_files(spark, lines, jobs.Warehouse(tmp_dir)).collect()
    assert {tuple(r) for r in got} == {
        ("zone_id_visits", "2017-03", None, None, None, 12, 3), ("grid_visits", "2014-05", None, -73.98, 40.75, None, 1),
        ("station_visits", "2016-01", 72, None, None, None, 1), ("station_visits", "2016-02", 79, None, None, None, 1),
        ("stations", None, 72, -73.99, 40.76, None, None), ("stations", None, 79, -74.0, 40.71, None, None)}
