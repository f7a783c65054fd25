"""Structured Streaming jobs over arriving trip files.

Sources are folders of Parquet trip files read with a declared schema.  Every
batch lands its trips under its own number, without those that an earlier batch
landed, so a line delivered again never counts twice and no state
is kept between batches.  Visits are counted from the newly landed trips alone
and stored per batch; readers add the batches up.  A batch replayed after a
restart rewrites its own partitions, so results are exactly once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from velozone.functions.months import bike_file_month, trip_file_month
from velozone.operators.visits import filter_known_zones, station_visits, zone_id_visits
from velozone.settings import KNOWN_ZONE_MAX, KNOWN_ZONE_MIN, ZONE_ERA_START
from velozone.sinks.tables import decode, replace_partitions
from velozone.sources.tables import SCHEMAS
from velozone.sources.trips import TRIP_KEY, bike_trip_columns, distinct_trips


def read_trip_stream(spark: SparkSession, table: str, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of trip rows from Parquet files arriving in ``folder``."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _landed(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    table = spark.read.schema(StructType([*schema.fields, StructField("batch", LongType())])).parquet(folder)
    return decode(table, ["month"])


def land_new_trips(batch: DataFrame, batch_id: int, folder: str) -> DataFrame:
    """Store the trips of a batch that no earlier batch has, by file month, and return them read back.

    Only trips landed for the same file months are looked at.
    """
    spark, month = batch.sparkSession, F.coalesce("month", F.lit(""))
    trips = distinct_trips(batch).persist()  # read for its months, then landed
    try:
        new = trips
        if batch_id > 0:
            months = [r[0] for r in trips.select(month).distinct().collect()]
            earlier = _landed(spark, folder, batch.schema).where((F.col("batch") < batch_id) & month.isin(months)) \
                .select(*[F.col(k).alias(f"landed_{k}") for k in TRIP_KEY])
            same = F.col("source_file").eqNullSafe(F.col("landed_source_file")) \
                & F.col("line_no").eqNullSafe(F.col("landed_line_no"))
            new = trips.join(earlier, same, "left_anti")
        replace_partitions(new.withColumn("batch", F.lit(batch_id)), folder, ["month", "batch"], file_per_partition=False)
    finally:
        trips.unpersist()
    return _landed(spark, folder, batch.schema).where(F.col("batch") == batch_id).drop("batch")


def _start(trips: DataFrame, sink, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = trips.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _count_new_trips(result_root: str, count):
    """``foreachBatch`` sink: land the new trips and store their ``count``."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        new = land_new_trips(batch, batch_id, f"{result_root}/trips")
        count(new).write.mode("overwrite").parquet(f"{result_root}/visits/batch={batch_id}")
    return sink


def start_zone_visits_stream(spark: SparkSession, zone_folder: str, pickup_folder: str, result_root: str,
                             checkpoint: str, max_files_per_trigger: int | None = None,
                             available_now: bool = True) -> StreamingQuery:
    """Keep visits per month and known zone current as zone-era and for-hire files arrive."""
    month = trip_file_month("source_file").alias("month")
    zone = read_trip_stream(spark, "taxi_zone_rows", zone_folder, max_files_per_trigger).select(
        "source_file", "line_no", month, F.array("pu_location_id", "do_location_id").alias("zone_ids")) \
        .where(F.col("month") >= ZONE_ERA_START)
    single = read_trip_stream(spark, "fhv_pickup_rows", pickup_folder, max_files_per_trigger).select(
        "source_file", "line_no", month, F.array("location_id").alias("zone_ids"))

    def count(trips: DataFrame) -> DataFrame:
        return zone_id_visits(filter_known_zones(trips.select("month", F.explode("zone_ids").alias("zone_id"))))

    return _start(zone.unionByName(single), _count_new_trips(result_root, count), checkpoint, available_now)


def start_station_visits_stream(spark: SparkSession, bike_folder: str, result_root: str, checkpoint: str,
                                max_files_per_trigger: int | None = None,
                                available_now: bool = True) -> StreamingQuery:
    """Maintain monthly visits per bike station as ride files arrive (null groups kept)."""
    rides = bike_trip_columns(read_trip_stream(spark, "bike_rides", bike_folder, max_files_per_trigger)).select(
        "source_file", "line_no", bike_file_month("source_file").alias("month"),
        "start_month", "end_month", "start_id", "end_id")
    return _start(rides, _count_new_trips(result_root, station_visits), checkpoint, available_now)


def start_trip_landing_stream(spark: SparkSession, zone_folder: str, landed: str, checkpoint: str,
                              max_files_per_trigger: int | None = None,
                              available_now: bool = True) -> StreamingQuery:
    """Land each zone-era trip exactly once into a Parquet table partitioned by month and batch."""
    rows = read_trip_stream(spark, "taxi_zone_rows", zone_folder, max_files_per_trigger)
    trips = rows.select("source_file", "line_no", trip_file_month("source_file").alias("month"),
                        F.col("pu_location_id").alias("pickup_zone_id"),
                        F.col("do_location_id").alias("dropoff_zone_id"), "pickup_datetime")
    return _start(trips, lambda batch, batch_id: land_new_trips(batch, batch_id, landed), checkpoint, available_now)


def start_hourly_pickups_stream(spark: SparkSession, zone_folder: str, result_root: str, checkpoint: str,
                                max_files_per_trigger: int | None = None,
                                available_now: bool = True) -> StreamingQuery:
    """Keep pickups per known zone and event-time hour current as zone-era files arrive, in any order.

    Every pickup counts in its own hour, however late its file comes; see
    :func:`read_hourly_pickups` for when an hour counts as closed.
    """
    trips = read_trip_stream(spark, "taxi_zone_rows", zone_folder, max_files_per_trigger).select(
        "source_file", "line_no", trip_file_month("source_file").alias("month"),
        F.col("pu_location_id").alias("zone_id"), "pickup_datetime")

    def count(new: DataFrame) -> DataFrame:
        known = new.where(F.col("pickup_datetime").isNotNull() & F.col("zone_id").between(KNOWN_ZONE_MIN, KNOWN_ZONE_MAX))
        return known.groupBy("zone_id", F.date_trunc("hour", "pickup_datetime").alias("hour_start")) \
            .agg(F.count(F.lit(1)).alias("visits"), F.max("pickup_datetime").alias("latest"))

    return _start(trips, _count_new_trips(result_root, count), checkpoint, available_now)


def read_hourly_pickups(spark: SparkSession, result_root: str, watermark: str = "1 day") -> DataFrame:
    """Pickups of every closed hour: one that ended at least ``watermark`` before the latest pickup seen.

    A late pickup raises the count of its closed hour.
    """
    counts = spark.read.parquet(f"{result_root}/visits")
    latest = counts.agg((F.max("latest") - F.expr(f"INTERVAL {watermark}") - F.expr("INTERVAL 1 hour")).alias("last_closed"))
    return counts.groupBy("zone_id", "hour_start").agg(F.sum("visits").alias("pickups")) \
        .join(F.broadcast(latest), F.col("hour_start") <= F.col("last_closed")).select("zone_id", "hour_start", "pickups")


def read_count_table(spark: SparkSession, result_root: str) -> DataFrame:
    """Visits counted so far by a stream, over all of its batches."""
    counts = spark.read.parquet(f"{result_root}/visits")
    keys = [c for c in counts.columns if c not in ("visits", "batch")]
    return counts.groupBy(*keys).agg(F.sum("visits").alias("visits"))
