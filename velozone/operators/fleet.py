"""The bike fleet over time: bikes on the road, bikes moved between rides, where stations stood, and where bikes beat taxis."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velozone.functions.months import month_of, parse_local_time, trip_file_month
from velozone.operators.spatial import points_in_zones
from velozone.settings import KNOWN_ZONE_MAX, KNOWN_ZONE_MIN, ZONE_ERA_START
from velozone.sources.trips import distinct_trips


def _seconds_left(moment: Column) -> Column:
    """Seconds from ``moment`` to the end of its day, fractions kept."""
    return F.lit(86400) - (F.hour(moment) * 3600 + F.minute(moment) * 60 + F.extract(F.lit("SECOND"), moment))


def rides_under_way(bike_rides: DataFrame) -> DataFrame:
    """``day, peak, peak_at, ride_hours`` of every day on which any ride is under way.

    A ride counts from its start up to, but not including, its end, however
    many days that takes; one that does not end after its start is left out.
    ``peak_at`` is the earliest instant of the day with the most rides.

    Starts and ends are summed per instant.  Running totals are taken within
    each hour only; what is carried into an hour comes from the hours' sums,
    a table whose length depends on the time span and not on the rides.
    """
    rides = distinct_trips(bike_rides.select("source_file", "line_no", parse_local_time("starttime").alias("start"),
                                             parse_local_time("stoptime").alias("stop"))).where("stop > start")
    ends = F.array(F.struct(F.col("start").alias("moment"), F.lit(1).alias("change")),
                   F.struct(F.col("stop").alias("moment"), F.lit(-1).alias("change")))
    changes = rides.select(F.inline(ends)).groupBy("moment").agg(F.sum("change").alias("change"))
    span = changes.agg(F.min(F.to_date("moment")).alias("first"), F.max(F.to_date("moment")).alias("last")).where("first IS NOT NULL")
    midnights = span.select(F.explode(F.sequence("first", "last")).alias("day")).select(
        F.col("day").cast("timestamp_ntz").alias("moment"), F.lit(0).cast("long").alias("change"))
    changes = changes.unionByName(midnights).withColumns({"day": F.to_date("moment"), "hour": F.hour("moment")})

    hours = changes.groupBy("day", "hour").agg(F.sum("change").alias("change"))
    before = Window.orderBy("day", "hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select("day", "hour", F.coalesce(F.sum("change").over(before), F.lit(0)).alias("carried"))
    so_far = Window.partitionBy("day", "hour").orderBy("moment").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    running = changes.join(carried, ["day", "hour"]).withColumn("rides", F.col("carried") + F.sum("change").over(so_far))
    days = running.groupBy("day").agg(
        F.min(F.struct((-F.col("rides")).alias("rides"), "moment")).alias("top"),
        F.sum(F.col("change") * _seconds_left(F.col("moment"))).alias("begun"),
        F.max(F.when((F.col("hour") == 0), F.col("carried"))).alias("overnight"))
    return days.where("top.rides < 0").select(
        "day", (-F.col("top.rides")).alias("peak"), F.col("top.moment").alias("peak_at"),
        ((F.col("begun").cast("double") + F.col("overnight") * 86400) / 3600).alias("ride_hours"))


def bike_relocations(bike_rides: DataFrame) -> DataFrame:
    """``month, from_station_id, to_station_id, moves``: bikes whose next ride starts where the last one did not end.

    A bike's rides are taken by starting time, then by file and line.  A move
    counts in the month of the later ride; it needs both station ids.  Rides
    without a bike or a readable starting time are left out.
    """
    rides = distinct_trips(bike_rides.select(
        "source_file", "line_no", "bike_id", parse_local_time("starttime").alias("start"),
        F.col("start_station_id").alias("to_station_id"), "end_station_id")).where("bike_id IS NOT NULL AND start IS NOT NULL")
    order = Window.partitionBy("bike_id").orderBy("start", "source_file", "line_no")
    moved = rides.withColumn("from_station_id", F.lag("end_station_id").over(order)).where("from_station_id != to_station_id")
    return moved.groupBy(month_of("start").alias("month"), "from_station_id", "to_station_id").agg(F.count(F.lit(1)).alias("moves"))


def station_history(bike_rides: DataFrame) -> DataFrame:
    """One row for each stretch of time in which a station was seen at one position.

    Returns ``station_id, version, latitude, longitude, valid_from, valid_to,
    sightings``.  Every ride shows its first station when it starts and its
    last one when it stops; sightings without an id, a position or a readable
    time are left out.  A version lasts until the next one's first sighting;
    a return to an old position is a new version.
    """
    rides = distinct_trips(bike_rides.select(
        "source_file", "line_no", parse_local_time("starttime").alias("start"), parse_local_time("stoptime").alias("stop"),
        *[f"{end}_station_{c}" for end in ("start", "end") for c in ("id", "latitude", "longitude")]))
    seen = F.array(*[F.struct(F.col(f"{end}_station_id").alias("station_id"), F.col(f"{end}_station_latitude").alias("latitude"),
                              F.col(f"{end}_station_longitude").alias("longitude"), F.col(time).alias("moment"))
                     for end, time in (("start", "start"), ("end", "stop"))])
    keys = ["station_id", "moment", "latitude", "longitude"]
    sightings = rides.select(F.inline(seen)).dropna(subset=keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy("station_id").orderBy("moment", "latitude", "longitude")
    place = F.struct("latitude", "longitude")
    sightings = sightings.withColumn("new", (~place.eqNullSafe(F.lag(place).over(order))).cast("int"))
    sightings = sightings.withColumn("version", F.sum("new").over(order).cast("int"))
    versions = sightings.groupBy("station_id", "version", "latitude", "longitude").agg(
        F.min("moment").alias("valid_from"), F.sum("n").alias("sightings"))
    following = F.lead("valid_from").over(Window.partitionBy("station_id").orderBy("version"))
    return versions.select("station_id", "version", "latitude", "longitude", "valid_from", following.alias("valid_to"), "sightings")


def bike_time_savings(taxi_zone_rows: DataFrame, bike_rides: DataFrame, positions: DataFrame, zones: DataFrame,
                      first_month: str = ZONE_ERA_START) -> DataFrame:
    """Taxi trips of files from ``first_month`` on that took longer than the usual bike ride between the same zones.

    Returns ``from_zone_id, to_zone_id, bike_rides, bike_seconds, taxi_trips,
    slower_taxi_trips, seconds_saved`` for pairs with both kinds of trip.
    ``bike_seconds`` is the median, the lower of the middle two.  ``positions``
    holds every ``latitude, longitude`` at which rides start or end; an end in
    several zones counts for each.  Rides are counted per pair of positions
    and duration first, and the median is read off the running counts.
    """
    start, end, pair = ["start_longitude", "start_latitude"], ["end_longitude", "end_latitude"], ["from_zone_id", "to_zone_id"]
    rides = distinct_trips(bike_rides.select(
        "source_file", "line_no", "tripduration", *[F.col(c.replace("_", "_station_")).alias(c) for c in start + end]))
    rides = rides.where("tripduration > 0").groupBy(*start, *end, "tripduration").agg(F.count(F.lit(1)).alias("n"))
    placed = points_in_zones(positions.select("longitude", "latitude").distinct(), zones)
    lengths = rides.join(placed.toDF(*start, "from_zone_id"), start).join(placed.toDF(*end, "to_zone_id"), end) \
        .groupBy(*pair, "tripduration").agg(F.sum("n").alias("n"))
    so_far = F.sum("n").over(Window.partitionBy(*pair).orderBy("tripduration"))
    total = F.sum("n").over(Window.partitionBy(*pair))
    bikes = lengths.withColumns({"so_far": so_far, "total": total}).where("2 * so_far >= total").groupBy(*pair).agg(
        F.max("total").alias("bike_rides"), F.min("tripduration").alias("bike_seconds"))

    known = F.col("from_zone_id").between(KNOWN_ZONE_MIN, KNOWN_ZONE_MAX) & F.col("to_zone_id").between(KNOWN_ZONE_MIN, KNOWN_ZONE_MAX)
    taxis = distinct_trips(taxi_zone_rows.where(trip_file_month("source_file") >= first_month).select(
        "source_file", "line_no", F.col("pu_location_id").alias("from_zone_id"), F.col("do_location_id").alias("to_zone_id"),
        F.expr("CAST(CAST(dropoff_datetime - pickup_datetime AS INTERVAL SECOND) AS DECIMAL(18, 6))").cast("double").alias("seconds"))
        .where(known & (F.col("seconds") > 0)))
    more = F.col("seconds") - F.col("bike_seconds")
    return taxis.join(bikes, pair).groupBy(*pair, "bike_rides", "bike_seconds").agg(
        F.count(F.lit(1)).alias("taxi_trips"), F.count_if(more > 0).alias("slower_taxi_trips"),
        F.sum(F.greatest(more, F.lit(0.0))).alias("seconds_saved"))
