"""Trip ingestion: one row per delivered trip, with the month each end counts in.

Trip tables keep each row's file name and line number.  Rows delivered twice
share both and are identical, so ``(source_file, line_no)`` identifies a trip;
the ingest readers keep one row per trip.  Taxi trips take the month named by
their file (late rows stay in the file's month); bike rides take the month of
each end's own timestamp.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velozone.functions.months import month_of, parse_local_time, trip_file_month
from velozone.settings import BIKE_TIME_FORMATS, COORD_ERA_END, ZONE_ERA_START

TRIP_KEY = ["source_file", "line_no"]


def distinct_trips(rows: DataFrame) -> DataFrame:
    """One row per ``(source_file, line_no)``.

    Rows equal in ``(source_file, line_no)`` are identical copies, so a
    ``distinct`` over the projected columns keeps exactly one row per trip.
    It plans as a hash aggregate with no buffers (``dropDuplicates`` would
    carry the other columns through sort-based ``first`` aggregates), and
    its shuffle hashes all columns, so a file holding a large share of all
    rows is still spread over many tasks.
    """
    return rows.distinct()


def ingest_coord_trips(taxi_point_rows: DataFrame, last_month: str = COORD_ERA_END) -> DataFrame:
    """Coordinate-era taxi trips of files up to ``last_month`` with both ends' coordinates."""
    trips = taxi_point_rows.select(
        "source_file", "line_no",
        trip_file_month("source_file").alias("month"),
        "pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude",
    ).where(F.col("month") <= F.lit(last_month))
    return distinct_trips(trips)


def ingest_pickup_trips(fhv_pickup_rows: DataFrame) -> DataFrame:
    """For-hire trips of 2015-2016, which carry one pickup zone, with their file's month."""
    trips = fhv_pickup_rows.select(
        "source_file", "line_no",
        trip_file_month("source_file").alias("month"),
        F.col("location_id").alias("zone_id"),
    )
    return distinct_trips(trips)


def ingest_zone_trips(taxi_zone_rows: DataFrame, first_month: str = ZONE_ERA_START) -> DataFrame:
    """Zone-era trips (yellow, green, for-hire, high-volume) of files from ``first_month`` on."""
    trips = taxi_zone_rows.select(
        "source_file", "line_no",
        trip_file_month("source_file").alias("month"),
        F.col("pu_location_id").alias("pickup_zone_id"),
        F.col("do_location_id").alias("dropoff_zone_id"),
    ).where(F.col("month") >= F.lit(first_month))
    return distinct_trips(trips)


def bike_trip_columns(bike_rides: DataFrame, formats=BIKE_TIME_FORMATS) -> DataFrame:
    """Bike rides projected to trip ends, before removing repeated deliveries."""
    return bike_rides.select(
        "source_file", "line_no",
        month_of(parse_local_time("starttime", formats)).alias("start_month"),
        month_of(parse_local_time("stoptime", formats)).alias("end_month"),
        F.col("start_station_id").alias("start_id"),
        F.col("start_station_latitude").alias("start_latitude"),
        F.col("start_station_longitude").alias("start_longitude"),
        F.col("end_station_id").alias("end_id"),
        F.col("end_station_latitude").alias("end_latitude"),
        F.col("end_station_longitude").alias("end_longitude"),
    )


def ingest_bike_trips(bike_rides: DataFrame, formats=BIKE_TIME_FORMATS) -> DataFrame:
    """One row per ride with a month for each end from its own timestamp."""
    return distinct_trips(bike_trip_columns(bike_rides, formats))


def trip_file_months(taxi_point_rows: DataFrame, taxi_zone_rows: DataFrame,
                     fhv_pickup_rows: DataFrame, bike_rides: DataFrame) -> DataFrame:
    """The month each trip file stands for, read from its name, and its number of distinct lines."""
    from velozone.functions.months import bike_file_month

    taxi = (taxi_point_rows.select("source_file", "line_no")
            .unionByName(taxi_zone_rows.select("source_file", "line_no"))
            .unionByName(fhv_pickup_rows.select("source_file", "line_no"))
            .withColumn("month", trip_file_month("source_file")))
    bike = bike_rides.select("source_file", "line_no").withColumn("month", bike_file_month("source_file"))
    lines = taxi.unionByName(bike).distinct()
    return lines.groupBy("source_file", "month").agg(F.count(F.lit(1)).alias("rows"))
