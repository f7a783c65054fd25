"""The batch jobs: each reads inputs, computes a layer and replaces its stored tables.

Stored layout below a warehouse root::

    staging/     stations, station_visits, grid_visits (by month), zone_id_visits, zones, businesses
    geo_joined/  station_zones, grid_zone_visits
    statistics/  taxi_zone_months (by month), bike_zone_months, business_zone_stats
    production/  zone_stats, zone_geojson, zone_features

Every table is replaced as a whole, so a rerun, or a run restarted from the
beginning after a failure, leaves the same tables.  Downstream jobs read
the stored tables of upstream ones, which also cuts lineage: a lost
executor recomputes from the last stored layer, not from raw files.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velozone.operators import businesses as biz
from velozone.operators import geometry as geo
from velozone.operators import reports as rep
from velozone.operators import statistics as st
from velozone.operators import visits as vis
from velozone.sinks.tables import (VersionedTable, content_digest, merge_latest, read_back, replace_partitions,
                                   replace_table)
from velozone.sources import businesses as bsrc
from velozone.sources import trips
from velozone.sources.csv_text import extract_trip_archives
from velozone.sources.layouts import delivered_rides, delivered_trips
from velozone.sources.tables import MULTIPOLYGON, Inputs
from velozone.sources.zones import rejected_zones
from velozone.functions.months import trip_file_month
from velozone.settings import DEFAULT_EXTENT

MONTH = ["month"]

ZONE_TABLE = T.StructType([
    T.StructField("zone_id", T.IntegerType()), T.StructField("zone_name", T.StringType()),
    T.StructField("borough", T.StringType()), T.StructField("geometry", MULTIPOLYGON)])
POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
BUSINESS_TABLE = T.StructType([
    T.StructField("business_id", T.StringType()), T.StructField("review_count", T.IntegerType()),
    T.StructField("rating", T.DoubleType()), T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()), T.StructField("geometry", POINT)])
ZONE_STATS_TABLE = T.StructType([
    T.StructField("zone_id", T.IntegerType()), T.StructField("zone_name", T.StringType()),
    T.StructField("borough", T.StringType()), T.StructField("taxi_visits", T.LongType()),
    T.StructField("bike_visits", T.LongType()), T.StructField("bike_stations", T.LongType()),
    T.StructField("business_avg_rating", T.DoubleType()), T.StructField("business_sum_reviews", T.LongType()),
    T.StructField("business_weighted_sum_reviews", T.DoubleType())])
MONTH_ZONE_VISITS = T.StructType([
    T.StructField("month", T.StringType()), T.StructField("zone_id", T.IntegerType()),
    T.StructField("visits", T.LongType())])


@dataclass(frozen=True)
class Warehouse:
    """Locations of the stored layers below ``root``."""

    root: str

    def path(self, layer: str, table: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{table}"


# ---------------------------------------------------------------- preparation

def prepare_zone_table(spark: SparkSession, zone_shapes: DataFrame, wh: Warehouse) -> DataFrame:
    """Reproject and normalize the zone boundary file and replace the stored zone table.

    Rows that are neither Polygon nor MultiPolygon are rejected into their
    own table with the reason.
    """
    replace_table(geo.prepare_zone_table(zone_shapes).select(*ZONE_TABLE.fieldNames()), wh.path("staging", "zones"))
    replace_table(rejected_zones(zone_shapes), wh.path("staging", "zone_rejects"))
    return read_back(spark, wh.path("staging", "zones"), ZONE_TABLE)


def prepare_business_table(spark: SparkSession, search_responses: DataFrame, wh: Warehouse) -> DataFrame:
    """Clean saved search responses into the business table with a point per business."""
    table = biz.prepare_business_table(bsrc.scan_business_hits(search_responses))
    table = table.withColumn("geometry", F.struct(F.col("longitude").alias("x"), F.col("latitude").alias("y")))
    replace_table(table, wh.path("staging", "businesses"))
    return read_back(spark, wh.path("staging", "businesses"), BUSINESS_TABLE)


# ---------------------------------------------------------------- trip reduction

def reduce_trip_files(spark: SparkSession, inputs: Inputs, wh: Warehouse, extent=DEFAULT_EXTENT,
                      written: dict[str, Observation] | None = None) -> dict[str, str]:
    """The weekly trip reduction: four staging tables from all trip eras and bike rides.

    De-duplicated bike rides feed two tables, so they are stored once and
    both reductions read the stored copy.  ``written`` may hold an observation
    for each table, to learn what was written (see :func:`replace_table`).
    """
    bike_path = wh.path("staging", "bike_trips")
    replace_table(trips.ingest_bike_trips(inputs.bike_rides), bike_path)
    bike = spark.read.parquet(bike_path)
    zone_trips = trips.ingest_zone_trips(inputs.taxi_zone_rows)
    pickups = trips.ingest_pickup_trips(inputs.fhv_pickup_rows)
    outputs = {
        "stations": (vis.stations(bike, extent), None),
        "station_visits": (vis.station_visits(bike), None),
        "grid_visits": (vis.grid_visits(trips.ingest_coord_trips(inputs.taxi_point_rows), extent), MONTH),
        "zone_id_visits": (vis.zone_id_visits(vis.filter_known_zones(vis.trip_endpoints(zone_trips, pickups))), None),
    }
    paths = {}
    for name, (df, parts) in outputs.items():
        paths[name] = wh.path("staging", name)
        replace_table(df, paths[name], partition_by=parts, written=(written or {}).get(name))
    return paths


def reduce_delivered_files(spark: SparkSession, lines: DataFrame, wh: Warehouse, extent=DEFAULT_EXTENT) -> DataFrame:
    """The four staging tables from the raw text of delivered files, replaced and read back as one table.

    ``table_name`` tells them apart; columns that a table lacks are null.
    """
    found = delivered_trips(lines).withColumn("source_file", F.col("path"))
    no_single = found.where(F.lit(False)).select("source_file", "line_no", "month", F.col("pickup_zone_id").alias("zone_id"))
    rides_path = wh.path("staging", "bike_trips")
    replace_table(delivered_rides(extract_trip_archives(lines)), rides_path)
    rides = spark.read.parquet(rides_path)
    outputs = {
        "stations": vis.stations(rides, extent),
        "station_visits": vis.station_visits(rides),
        "grid_visits": vis.grid_visits(found, extent),
        "zone_id_visits": vis.zone_id_visits(vis.filter_known_zones(vis.trip_endpoints(found, no_single))),
    }
    columns = {"month": "string", "station_id": "int", "longitude": "double", "latitude": "double", "zone_id": "int",
               "visits": "bigint"}
    tables = []
    for name, df in outputs.items():
        replace_table(df, wh.path("staging", name))
        stored = spark.read.parquet(wh.path("staging", name))
        tables.append(stored.select(F.lit(name).alias("table_name"), *[
            (F.col(c) if c in stored.columns else F.lit(None)).cast(t).alias(c) for c, t in columns.items()]))
    return reduce(DataFrame.unionByName, tables)


def _staging(spark: SparkSession, wh: Warehouse, name: str) -> DataFrame:
    parts = MONTH if name == "grid_visits" else None
    return read_back(spark, wh.path("staging", name), partition_by=parts)


# ---------------------------------------------------------------- zone statistics

def build_zone_statistics(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Spatial joins, monthly zone statistics, business statistics and the published tables.

    Reads the stored staging tables; every table it writes is replaced as a
    whole.  Returns the stored per-zone table read back.
    """
    zones = read_back(spark, wh.path("staging", "zones"), ZONE_TABLE)
    businesses = read_back(spark, wh.path("staging", "businesses"))

    def store(layer, name, df, parts=None, sort_by=None):
        replace_table(df, wh.path(layer, name), partition_by=parts, sort_by=sort_by)
        return read_back(spark, wh.path(layer, name), partition_by=parts)

    station_zones = store("geo_joined", "station_zones", st.station_zones(_staging(spark, wh, "stations"), zones))
    grid_zone = store("geo_joined", "grid_zone_visits", st.grid_zone_visits(_staging(spark, wh, "grid_visits"), zones))
    taxi_months = store("statistics", "taxi_zone_months",
                        st.taxi_zone_months(grid_zone, _staging(spark, wh, "zone_id_visits")), MONTH)
    bike_months = store("statistics", "bike_zone_months", st.bike_zone_months(
        st.station_visits_by_zone(_staging(spark, wh, "station_visits"), station_zones)))
    business_stats = store("statistics", "business_zone_stats", st.business_zone_stats(businesses, zones))
    store("production", "zone_geojson", geo.zone_geojson(zones), sort_by=["zone_id"])
    stats = st.zone_stats(zones, st.align_zone_months(taxi_months, bike_months), business_stats)
    replace_table(stats, wh.path("production", "zone_stats"), sort_by=["zone_id"])
    return read_back(spark, wh.path("production", "zone_stats"), ZONE_STATS_TABLE)


def refresh_all_layers(spark: SparkSession, inputs: Inputs, wh: Warehouse) -> DataFrame:
    """One run from raw inputs to both published tables, replacing every stored layer.

    Late rows count in the month of the file they came in, wherever they
    arrived, because every run rebuilds from all files.
    """
    prepare_zone_table(spark, inputs.zone_shapes, wh)
    prepare_business_table(spark, inputs.search_responses, wh)
    reduce_trip_files(spark, inputs, wh)
    return build_zone_statistics(spark, wh)


def read_published_zone_stats(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return read_back(spark, wh.path("production", "zone_stats"), ZONE_STATS_TABLE)


def publish_dashboard_data(spark: SparkSession, wh: Warehouse, k: int = 15) -> DataFrame:
    """Shape the published tables for the map and charts, and store the zone feature table.

    Returns one row per displayed metric and zone with its label, value and
    rank when in the metric's top ``k``.
    """
    stats = read_published_zone_stats(spark, wh)
    geojson = read_back(spark, wh.path("production", "zone_geojson"))
    replace_table(geo.zone_features(geojson), wh.path("production", "zone_features"), sort_by=["zone_id"])
    return rep.layers_with_top_rank(rep.zone_metric_layers(stats), k)


# ---------------------------------------------------------------- table maintenance

def replace_layer_table(spark: SparkSession, df: DataFrame, path: str, partition_by=MONTH) -> DataFrame:
    """Drop and recreate a derived table from its defining query, partitioned by month."""
    replace_table(df, path, partition_by=partition_by)
    return read_back(spark, path, partition_by=partition_by).select(*df.columns)


def taxi_zone_months_for(inputs: Inputs, zones: DataFrame, months: list[str] | None = None) -> DataFrame:
    """Monthly taxi visits per zone, optionally for a list of ``months`` only.

    The files of those months are looked up by name first; the scans then
    filter on plain file names, so Parquet skips what holds none of them.
    """
    def only(df):
        if months is None:
            return df
        names = df.select("source_file").where(trip_file_month("source_file").isin(months)).distinct().collect()
        return df.where(F.col("source_file").isin([r.source_file for r in names]))

    coord = trips.ingest_coord_trips(only(inputs.taxi_point_rows))
    zone_trips = trips.ingest_zone_trips(only(inputs.taxi_zone_rows))
    pickups = trips.ingest_pickup_trips(only(inputs.fhv_pickup_rows))
    grid = st.grid_zone_visits(vis.grid_visits(coord), zones)
    ids = vis.zone_id_visits(vis.filter_known_zones(vis.trip_endpoints(zone_trips, pickups)))
    return st.taxi_zone_months(grid, ids)


def incremental_month_refresh(spark: SparkSession, inputs: Inputs, zones: DataFrame, table_path: str,
                              new_files: list[str]) -> DataFrame:
    """Fold newly delivered files into the stored monthly taxi table, replacing only their months.

    The months are those the new files' names give; each is recomputed from
    all files of that month and its partition is rewritten, so applying the
    same files twice changes nothing.  Each rewritten month also gets a row
    without zone, which readers skip: it replaces the partition of a month
    that lost all its visits.
    """
    names = spark.createDataFrame([(f,) for f in new_files], "source_file string")
    touched = [r.month for r in names.select(trip_file_month("source_file").alias("month")).distinct().collect()]
    fresh = taxi_zone_months_for(inputs, zones, touched).select(*MONTH_ZONE_VISITS.fieldNames())
    markers = spark.createDataFrame([(m, None, 0) for m in touched], MONTH_ZONE_VISITS)
    replace_partitions(fresh.unionByName(markers), table_path, MONTH)
    return read_zone_months(spark, table_path)


def read_zone_months(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored monthly taxi table, without the rows that mark refreshed months."""
    return read_back(spark, table_path, partition_by=MONTH).select(*MONTH_ZONE_VISITS.fieldNames()) \
        .where(F.col("zone_id").isNotNull())


def merge_venue_directory(spark: SparkSession, batch: DataFrame, table_root: str,
                          version: int | None = None) -> DataFrame:
    """Upsert a batch of directory rows: keep the latest version of each business."""
    table = VersionedTable(spark, table_root)
    return merge_latest(table, bsrc.venue_latest_versions(batch), ["business_id"], "updated_at", version)


def write_staging_tables(spark: SparkSession, inputs: Inputs, wh: Warehouse) -> DataFrame:
    """Run the trip reduction and report, per staging table, its rows and whether it reads back as written.

    Rows are counted and summed into a checksum on their way into the table,
    so nothing is computed twice; only the stored tables are read again.
    """
    written = {name: Observation() for name in ("stations", "station_visits", "grid_visits", "zone_id_visits")}
    reduce_trip_files(spark, inputs, wh, written=written)
    rows = []
    for name, observed in written.items():
        stored = _staging(spark, wh, name)
        found = stored.agg(*content_digest(sorted(stored.columns))).first().asDict()
        rows.append((name, found["rows"], found == observed.get))
    return spark.createDataFrame(rows, "table_name string, rows bigint, identical boolean")


def write_geometry_tables(spark: SparkSession, inputs: Inputs, wh: Warehouse) -> DataFrame:
    """Replace the zone and business tables and return the zone table read back with declared types."""
    prepare_business_table(spark, inputs.search_responses, wh)
    return prepare_zone_table(spark, inputs.zone_shapes, wh)
