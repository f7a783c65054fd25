"""Data-quality checks on delivered trip rows: late rows, repeated deliveries, quarantines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velozone.functions.geo import in_extent
from velozone.functions.months import month_of, parse_local_time, trip_file_month
from velozone.settings import BIKE_TIME_FORMATS, DEFAULT_EXTENT
from velozone.sources.trips import distinct_trips


def late_trip_rows(timed_rows: DataFrame) -> DataFrame:
    """Per file: rows whose own time falls before, after or outside the month its name gives.

    ``timed_rows``: ``source_file, line_no, row_time``.  Month strings compare
    in time order, so ``late`` means the row's month precedes the file's and
    ``early`` means it follows it.  Files without a month in their name count
    neither.
    """
    trips = distinct_trips(timed_rows).select(
        "source_file", trip_file_month("source_file").alias("file_month"), month_of("row_time").alias("m"))
    named = F.col("file_month") != ""
    return trips.groupBy("source_file", "file_month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(named & (F.col("m") < F.col("file_month")), 1)).alias("late"),
        F.count(F.when(named & (F.col("m") > F.col("file_month")), 1)).alias("early"),
        F.count(F.when(F.col("m").isNull(), 1)).alias("missing"))


def duplicate_trip_rows(rows: DataFrame, table_name: str) -> DataFrame:
    """Files holding at least one line delivered more than once, with the number of extra copies.

    Lines are counted per ``(source_file, line_no)`` first, so a file holding a
    large share of all rows is still spread over many tasks.
    """
    per_line = rows.groupBy("source_file", "line_no").agg(F.count(F.lit(1)).alias("n"))
    per_file = per_line.groupBy("source_file").agg(
        F.sum("n").cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct_lines"))
    return per_file.where(F.col("rows") > F.col("distinct_lines")).select(
        F.lit(table_name).alias("table_name"), "source_file", "rows", "distinct_lines",
        (F.col("rows") - F.col("distinct_lines")).alias("extra_copies"))


def coord_trip_reasons(taxi_point_rows: DataFrame, extent=DEFAULT_EXTENT) -> DataFrame:
    """Each coordinate-era trip with the first rule it fails, or null when valid.

    Rules: ``no_month`` (no ``yyyy-MM`` in the file name), ``no_end`` (each end
    misses a coordinate), ``outside`` (neither end inside the box).
    """
    trips = distinct_trips(taxi_point_rows)
    month = trip_file_month("source_file")
    pickup_missing = F.col("pickup_longitude").isNull() | F.col("pickup_latitude").isNull()
    dropoff_missing = F.col("dropoff_longitude").isNull() | F.col("dropoff_latitude").isNull()
    pickup_in = F.coalesce(in_extent(F.col("pickup_longitude"), F.col("pickup_latitude"), extent), F.lit(False))
    dropoff_in = F.coalesce(in_extent(F.col("dropoff_longitude"), F.col("dropoff_latitude"), extent), F.lit(False))
    reason = (F.when(month == "", F.lit("no_month"))
              .when(pickup_missing & dropoff_missing, F.lit("no_end"))
              .when(~pickup_in & ~dropoff_in, F.lit("outside")))
    return trips.withColumn("reason", reason)


def bike_ride_reasons(bike_rides: DataFrame, extent=DEFAULT_EXTENT, formats=BIKE_TIME_FORMATS) -> DataFrame:
    """Each ride with the first rule it fails, or null when valid.

    Rules: ``bad_time`` (a time does not parse), ``reversed`` (stop before
    start), ``no_station`` (a station id is missing), ``off_map`` (a station
    position outside the box, zeros and missing coordinates included).
    """
    rides = distinct_trips(bike_rides)
    start = parse_local_time("starttime", formats)
    stop = parse_local_time("stoptime", formats)

    def on_map(lat, lon):
        return F.coalesce(in_extent(F.col(lon), F.col(lat), extent), F.lit(False))

    reason = (F.when(start.isNull() | stop.isNull(), F.lit("bad_time"))
              .when(stop < start, F.lit("reversed"))
              .when(F.col("start_station_id").isNull() | F.col("end_station_id").isNull(), F.lit("no_station"))
              .when(~on_map("start_station_latitude", "start_station_longitude")
                    | ~on_map("end_station_latitude", "end_station_longitude"), F.lit("off_map")))
    return rides.withColumn("reason", reason)
