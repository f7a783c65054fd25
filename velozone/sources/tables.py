"""Typed readers for the stored input tables.

Every table is read with an explicit schema, so no file footer decides a type
and Catalyst can prune columns straight into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_XY = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
RING = T.ArrayType(_XY)
POLYGON = T.ArrayType(RING)
MULTIPOLYGON = T.ArrayType(POLYGON)

SCHEMAS: dict[str, T.StructType] = {
    "taxi_point_rows": T.StructType([
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("vendor_id", T.StringType()),
        T.StructField("pickup_datetime", T.TimestampNTZType()),
        T.StructField("dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.IntegerType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("pickup_longitude", T.DoubleType()),
        T.StructField("pickup_latitude", T.DoubleType()),
        T.StructField("rate_code", T.StringType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("dropoff_longitude", T.DoubleType()),
        T.StructField("dropoff_latitude", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
    ]),
    "taxi_zone_rows": T.StructType([
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("hvfhs_license_num", T.StringType()),
        T.StructField("dispatching_base_num", T.StringType()),
        T.StructField("vendor_id", T.IntegerType()),
        T.StructField("pickup_datetime", T.TimestampNTZType()),
        T.StructField("dropoff_datetime", T.TimestampNTZType()),
        T.StructField("pu_location_id", T.IntegerType()),
        T.StructField("do_location_id", T.IntegerType()),
        T.StructField("passenger_count", T.IntegerType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
    ]),
    "fhv_pickup_rows": T.StructType([
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("dispatching_base_num", T.StringType()),
        T.StructField("pickup_date", T.TimestampNTZType()),
        T.StructField("location_id", T.IntegerType()),
    ]),
    "bike_rides": T.StructType([
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("tripduration", T.IntegerType()),
        T.StructField("starttime", T.StringType()),
        T.StructField("stoptime", T.StringType()),
        T.StructField("start_station_id", T.IntegerType()),
        T.StructField("start_station_name", T.StringType()),
        T.StructField("start_station_latitude", T.DoubleType()),
        T.StructField("start_station_longitude", T.DoubleType()),
        T.StructField("end_station_id", T.IntegerType()),
        T.StructField("end_station_name", T.StringType()),
        T.StructField("end_station_latitude", T.DoubleType()),
        T.StructField("end_station_longitude", T.DoubleType()),
        T.StructField("bike_id", T.LongType()),
        T.StructField("usertype", T.StringType()),
        T.StructField("birth_year", T.IntegerType()),
        T.StructField("gender", T.IntegerType()),
    ]),
    "trip_file_lines": T.StructType([
        T.StructField("archive", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]),
    "zone_shapes": T.StructType([
        T.StructField("objectid", T.IntegerType()),
        T.StructField("shape_leng", T.DoubleType()),
        T.StructField("shape_area", T.DoubleType()),
        T.StructField("zone", T.StringType()),
        T.StructField("location_id", T.IntegerType()),
        T.StructField("borough", T.StringType()),
        T.StructField("shape_type", T.StringType()),
        T.StructField("polygon", POLYGON),
        T.StructField("multipolygon", MULTIPOLYGON),
    ]),
    "search_responses": T.StructType([
        T.StructField("response_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("request", T.StructType([
            T.StructField("latitude", T.DoubleType()),
            T.StructField("longitude", T.DoubleType()),
            T.StructField("radius", T.IntegerType()),
            T.StructField("limit", T.IntegerType()),
            T.StructField("sort_by", T.StringType()),
        ])),
        T.StructField("error", T.StructType([
            T.StructField("code", T.StringType()),
            T.StructField("description", T.StringType()),
        ])),
        T.StructField("total", T.LongType()),
        T.StructField("businesses", T.ArrayType(T.StructType([
            T.StructField("id", T.StringType()),
            T.StructField("name", T.StringType()),
            T.StructField("is_closed", T.BooleanType()),
            T.StructField("review_count", T.IntegerType()),
            T.StructField("categories", T.ArrayType(T.StringType())),
            T.StructField("rating", T.DoubleType()),
            T.StructField("coordinates", T.StructType([
                T.StructField("latitude", T.DoubleType()),
                T.StructField("longitude", T.DoubleType()),
            ])),
            T.StructField("distance", T.DoubleType()),
        ]))),
    ]),
    "venue_directory": T.StructType([
        T.StructField("business_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("review_count", T.IntegerType()),
        T.StructField("categories", T.ArrayType(T.StringType())),
        T.StructField("is_closed", T.BooleanType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table from ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


class Inputs:
    """Lazy access to the input tables of one folder: ``Inputs(spark, d).bike_rides``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)
