"""Delivered trip text: which fields of a line hold a trip's ends, and the trips read by them.

A file's name gives its family and month; these decide the fields, whatever
the header says.  Files of other families or months give no trips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velozone.functions.csv import clean_field, split_fields
from velozone.functions.months import file_name, month_of, parse_local_time
from velozone.settings import COORD_ERA_END, ZONE_ERA_START

#: Fields, from 1, with the zone ids of pickup and dropoff in yellow and green files of the zone era.
ZONE_ID_FIELDS = {"yellow": (8, 9), "green": (6, 7)}
_LAST_MONTH = "2019-12"


def _fields_of(family: Column, month: Column) -> tuple[Column, Column]:
    """Arrays of field numbers: longitude and latitude of both ends, and zone ids of both ends."""
    numbers = lambda *n: F.array(*[F.lit(k) for k in n])
    year = F.substring(month, 1, 4)
    points = month <= COORD_ERA_END
    zones = month.between(ZONE_ERA_START, _LAST_MONTH)
    coordinates = F.when((family == "yellow") & (month >= "2009-01") & points, numbers(6, 7, 10, 11)) \
        .when((family == "green") & (month >= "2013-01") & points, numbers(6, 7, 8, 9))
    ids = F.when(family == "fhvhv", numbers(5, 6))
    for name, places in ZONE_ID_FIELDS.items():
        ids = ids.when((family == name) & zones, numbers(*places))
    ids = ids.when((family == "fhv") & year.isin("2015", "2016"), numbers(3)) \
        .when((family == "fhv") & (year == "2018"), numbers(3, 4)) \
        .when((family == "fhv") & year.isin("2017", "2019"), numbers(4, 5))
    return coordinates, ids


def _value(fields: Column, number: Column, kind: str) -> Column:
    """A field as a number of type ``kind``; null if it is missing or written otherwise."""
    text = clean_field(F.get(fields, number - 1))
    form = r"^[+-]?\d+$" if kind == "int" else r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
    return F.when(text.rlike(form), text.try_cast(kind))


def delivered_trips(lines: DataFrame) -> DataFrame:
    """Taxi and for-hire trips of every layout: ``path, line_no, month``, coordinates and zone ids of both ends.

    ``month`` is that of the file name, or ``''`` if more text follows it, as
    in revised files.  Header and blank lines give no trip; a value that is
    missing or not of its type is null.
    """
    name = file_name("path")
    part = lambda group: F.regexp_extract(name, r"^(yellow|green|fhv|fhvhv)_tripdata_(\d{4}-\d{2})(.*)\.csv$", group)
    rows = lines.where(F.col("archive").isNull() & (F.col("line_no") > 1) & (F.trim("line") != "")).select(
        "path", "line_no", "line", part(1).alias("family"), part(2).alias("named"), part(3).alias("rest"))
    plain_only = F.col("family").isin("yellow", "green") & F.col("named").between("2016-01", "2016-09")
    coordinates, ids = _fields_of(F.col("family"), F.col("named"))
    rows = rows.where((F.col("family") != "") & ~(plain_only & (F.col("rest") != ""))) \
        .withColumns({"at": coordinates, "ids": ids}).where(F.col("at").isNotNull() | F.col("ids").isNotNull()) \
        .withColumn("fields", split_fields(F.col("line")))
    ends = ["pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude"]
    return rows.select(
        "path", "line_no", F.when(F.col("rest") == "", F.col("named")).otherwise("").alias("month"),
        *[_value(F.col("fields"), F.get("at", F.lit(i)), "double").alias(c) for i, c in enumerate(ends)],
        *[_value(F.col("fields"), F.get("ids", F.lit(i)), "int").alias(c)
          for i, c in enumerate(["pickup_zone_id", "dropoff_zone_id"])])


def delivered_rides(members: DataFrame) -> DataFrame:
    """Bike rides from the lines of archive members, with the columns of ingested rides."""
    rows = members.where((F.col("line_no") > 1) & (F.trim("line") != "")).withColumn("fields", split_fields(F.col("line")))
    month = lambda number: month_of(parse_local_time(clean_field(F.get("fields", F.lit(number - 1)))))
    value = lambda number, kind: _value(F.col("fields"), F.lit(number), kind)
    return rows.select(
        "archive", "member", "line_no", month(2).alias("start_month"), month(3).alias("end_month"),
        value(4, "int").alias("start_id"), value(6, "double").alias("start_latitude"), value(7, "double").alias("start_longitude"),
        value(8, "int").alias("end_id"), value(10, "double").alias("end_latitude"), value(11, "double").alias("end_longitude"))
