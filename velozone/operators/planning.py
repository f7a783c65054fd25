"""Planning the bike network: docks per station, new sites, and where bikes could replace taxis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velozone.functions.geo import haversine_m, in_extent, snap
from velozone.functions.months import parse_local_time
from velozone.operators.spatial import points_in_zones, within_radius
from velozone.settings import DEFAULT_EXTENT, GRID_DECIMALS, KNOWN_ZONE_MAX, KNOWN_ZONE_MIN
from velozone.sources.trips import distinct_trips


def station_dock_needs(bike_rides: DataFrame) -> DataFrame:
    """Bikes and free docks that each station needs at the start of a day.

    Rides leaving and arriving move a station's balance, which starts each
    calendar day at 0.  How far it falls is the bikes needed, how far it rises
    the free docks.  Moves of one instant are summed before the running total,
    and each window holds one station's day, so a busy station is spread over
    its days.
    """
    rides = distinct_trips(bike_rides.select("source_file", "line_no", "starttime", "stoptime",
                                             "start_station_id", "end_station_id"))
    moves = rides.select(F.inline(F.array(
        F.struct(F.col("start_station_id").alias("station_id"), parse_local_time("starttime").alias("at"),
                 F.lit(-1).alias("change")),
        F.struct(F.col("end_station_id").alias("station_id"), parse_local_time("stoptime").alias("at"),
                 F.lit(1).alias("change"))))).where(F.col("station_id").isNotNull() & F.col("at").isNotNull())
    instants = moves.groupBy("station_id", F.to_date("at").alias("day"), "at").agg(F.sum("change").alias("change"))
    so_far = Window.partitionBy("station_id", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    days = instants.withColumn("balance", F.sum("change").over(so_far)).groupBy("station_id", "day").agg(
        F.greatest(-F.min("balance"), F.lit(0)).alias("shortfall"),
        F.greatest(F.max("balance"), F.lit(0)).alias("surplus"))
    return days.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("active_days"), F.max("shortfall").alias("bikes_needed"),
        F.max("surplus").alias("free_docks_needed"),
        F.max(F.col("shortfall") + F.col("surplus")).alias("docks_needed"))


def zone_pair_bike_share(zone_trips: DataFrame, bike_trips: DataFrame, positions: DataFrame, zones: DataFrame,
                         first_month: str, last_month: str) -> DataFrame:
    """Taxi trips and bike rides from zone to zone in the months that both sources cover.

    ``positions`` holds every ``latitude, longitude`` at which a ride starts or
    ends.  Rides are counted per pair of positions before zones are attached,
    so the joins work on pairs of stations.  An end in several zones counts for each.
    """
    taxi = zone_trips.where(F.col("month").between(first_month, last_month)
                            & F.col("pickup_zone_id").between(KNOWN_ZONE_MIN, KNOWN_ZONE_MAX)
                            & F.col("dropoff_zone_id").between(KNOWN_ZONE_MIN, KNOWN_ZONE_MAX)) \
        .groupBy(F.col("pickup_zone_id").alias("from_zone_id"), F.col("dropoff_zone_id").alias("to_zone_id")) \
        .agg(F.count(F.lit(1)).alias("taxi_trips"))
    start, end = ["start_longitude", "start_latitude"], ["end_longitude", "end_latitude"]
    pairs = bike_trips.where(F.col("start_month").between(first_month, last_month)) \
        .groupBy(*start, *end).agg(F.count(F.lit(1)).alias("rides"))
    placed = points_in_zones(positions.select("longitude", "latitude").distinct(), zones)
    bikes = pairs.join(placed.toDF(*start, "from_zone_id"), start).join(placed.toDF(*end, "to_zone_id"), end) \
        .groupBy("from_zone_id", "to_zone_id").agg(F.sum("rides").alias("bike_rides"))
    both = taxi.join(bikes, ["from_zone_id", "to_zone_id"], "full").na.fill(0, ["taxi_trips", "bike_rides"])
    return both.withColumn("bike_share", F.col("bike_rides") / (F.col("taxi_trips") + F.col("bike_rides")))


def trip_end_accounting(coord_ends: DataFrame, zone_trips: DataFrame, pickup_trips: DataFrame,
                        station_visits: DataFrame, stations: DataFrame, station_zones: DataFrame, zones: DataFrame,
                        extent=DEFAULT_EXTENT) -> DataFrame:
    """What becomes of every trip end on its way to the zone statistics, per source and month.

    An end is missing its place, lies outside the map, lies on the map but in
    no zone, or is counted.  Ends are counted per grid point, zone id or station
    before their place is looked up.
    """
    lon, lat = F.col("longitude"), F.col("latitude")
    inside = in_extent(lon, lat, extent)
    known = F.when(lon.isNull() | lat.isNull(), "missing").when(~inside, "outside")
    by_point = coord_ends.select(
        "month", known.alias("fate"), F.when(inside, snap(lon, GRID_DECIMALS)).alias("longitude"),
        F.when(inside, snap(lat, GRID_DECIMALS)).alias("latitude")) \
        .groupBy("month", "fate", "longitude", "latitude").agg(F.count(F.lit(1)).alias("ends")) \
        .groupBy("longitude", "latitude").agg(F.collect_list(F.struct("month", "fate", "ends")).alias("months"))
    # Asking for the list keeps both sides on one shuffle, so the trips are read once.
    points = by_point.where(F.size("months") > 0).select("longitude", "latitude")
    in_zone = points_in_zones(points, zones).select("longitude", "latitude").distinct().withColumn("hit", F.lit(True))
    coordinate = by_point.join(in_zone, ["longitude", "latitude"], "left").select("hit", F.inline("months")).select(
        F.lit("coordinate").alias("source"), "month", "ends",
        F.coalesce("fate", F.when(F.col("hit"), "counted"), F.lit("no_zone")).alias("fate"))

    zone = F.col("zone_id")
    zone_id_ends = zone_trips.select(F.lit("zone").alias("source"), "month", F.explode(
        F.array("pickup_zone_id", "dropoff_zone_id")).alias("zone_id")) \
        .unionByName(pickup_trips.select(F.lit("pickup").alias("source"), "month", "zone_id"))
    by_zone_id = zone_id_ends.select("source", "month", F.when(zone.isNull(), "missing").when(
        zone.between(KNOWN_ZONE_MIN, KNOWN_ZONE_MAX), "counted").otherwise("outside").alias("fate")) \
        .groupBy("source", "month", "fate").agg(F.count(F.lit(1)).alias("ends"))

    on_map = stations.select("station_id").distinct().withColumn("on_map", F.lit(True))
    zoned = station_zones.select("station_id").distinct().withColumn("zoned", F.lit(True))
    bike = station_visits.join(on_map, "station_id", "left").join(zoned, "station_id", "left").select(
        F.lit("bike").alias("source"), "month", F.col("visits").alias("ends"),
        F.when(F.col("station_id").isNull(), "missing").when(F.col("on_map").isNull(), "outside")
        .when(F.col("zoned").isNull(), "no_zone").otherwise("counted").alias("fate"))

    ends = coordinate.unionByName(by_zone_id).unionByName(bike)
    return ends.groupBy("source", "month").agg(F.sum("ends").alias("ends"), *[
        F.sum(F.when(F.col("fate") == fate, F.col("ends")).otherwise(0)).alias(fate)
        for fate in ("missing", "outside", "no_zone", "counted")])


def demand_points(grid_visits: DataFrame, zones: DataFrame) -> DataFrame:
    """Grid points inside a zone with their visits of all months and their lowest zone id."""
    visits = grid_visits.groupBy("longitude", "latitude").agg(F.sum("visits").alias("visits"))
    placed = points_in_zones(visits.where(F.col("visits") > 0).select("longitude", "latitude"), zones)
    lowest = placed.groupBy("longitude", "latitude").agg(F.min("zone_id").alias("zone_id"))
    return visits.join(lowest, ["longitude", "latitude"])


def site_candidates(points: DataFrame, stations: DataFrame, near_m: float = 300.0) -> DataFrame:
    """Every demand point with the list of demand points near it that no station serves yet.

    The grid bounds such a list to a few dozen points.
    """
    places = stations.select("latitude", "longitude").distinct().withColumn("place", F.struct("longitude", "latitude"))
    served = within_radius(places, points, near_m, key="place", decimals=None).select("longitude", "latitude").distinct()
    unserved = points.join(served, ["longitude", "latitude"], "left_anti").select("longitude", "latitude", "visits")
    sites = points.select("longitude", "latitude", F.struct("longitude", "latitude", "zone_id").alias("site"))
    return within_radius(sites, unserved, near_m, key="site", decimals=None) \
        .groupBy("site").agg(F.collect_list(F.struct("longitude", "latitude", "visits")).alias("near")) \
        .select("site.*", "near")


def next_station_sites(spark: SparkSession, candidates: DataFrame, count: int = 15, near_m: float = 300.0) -> DataFrame:
    """The ``count`` best new sites, chosen one after another by the demand that each newly serves.

    ``candidates`` (from :func:`site_candidates`) should be a stored table: each
    choice reads it once.  Only the chosen sites reach the driver.  Ties go to
    the smaller longitude, then the smaller latitude.
    """
    chosen = []
    while len(chosen) < count:
        def still_unserved(p):
            free = F.lit(True)
            for site in chosen:
                free = free & (haversine_m(F.lit(site.latitude), F.lit(site.longitude), p["latitude"],
                                           p["longitude"]) > near_m)
            return free

        gain = F.aggregate(F.filter("near", still_unserved), F.lit(0).cast("long"), lambda s, p: s + p["visits"])
        best = candidates.select("longitude", "latitude", "zone_id", gain.alias("new_visits")) \
            .where(F.col("new_visits") > 0).orderBy(F.desc("new_visits"), "longitude", "latitude").head()
        if best is None:
            break
        chosen.append(best)
    return spark.createDataFrame([(rank, *site) for rank, site in enumerate(chosen, 1)],
                                 "site_rank int, longitude double, latitude double, zone_id int, new_visits bigint")
