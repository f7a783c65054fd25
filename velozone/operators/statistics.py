"""Zone statistics: visits per zone and month, bike coverage, business metrics, the per-zone table.

Inputs are already reduced (one row per month and key), so the joins here
are between compact tables, and Spark broadcasts a side that it measures
as small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velozone.operators.spatial import points_in_zones


def grid_zone_visits(grid_visits_df: DataFrame, zones: DataFrame, **pip_kwargs) -> DataFrame:
    """Grid-point visits summed per month and containing zone.

    Each grid point carries its counts as a short list of months, so the
    spatial join and the join back by exact coordinates work on one row per
    point.  A point inside several zones counts in each.
    """
    by_point = grid_visits_df.groupBy("longitude", "latitude").agg(
        F.collect_list(F.struct("month", "visits")).alias("months"))
    # Both sides need the list, so they share one shuffle and the trips are read once.
    points = by_point.where(F.size("months") > 0).select("longitude", "latitude")
    matched = points_in_zones(points, zones, **pip_kwargs)
    joined = by_point.join(matched, ["longitude", "latitude"]).select("zone_id", F.inline("months"))
    return joined.groupBy("month", "zone_id").agg(F.sum("visits").cast("long").alias("visits"))


def taxi_zone_months(grid_zone_visits_df: DataFrame, zone_id_visits_df: DataFrame) -> DataFrame:
    """Both taxi eras per month and zone; months present in both eras add up."""
    both = grid_zone_visits_df.select("month", "zone_id", "visits").unionByName(
        zone_id_visits_df.select("month", "zone_id", "visits"))
    return both.groupBy("month", "zone_id").agg(F.sum("visits").cast("long").alias("visits"))


def station_zones(stations_df: DataFrame, zones: DataFrame, **pip_kwargs) -> DataFrame:
    """Distinct (zone, station) pairs where some position of the station lies inside the zone."""
    points = stations_df.select("longitude", "latitude").distinct()
    matched = points_in_zones(points, zones, **pip_kwargs)
    joined = stations_df.join(matched, ["longitude", "latitude"])
    return joined.select("zone_id", "station_id").distinct()


def station_visits_by_zone(station_visits_df: DataFrame, station_zones_df: DataFrame) -> DataFrame:
    """Monthly station visits with the zones of each station; unmapped and null stations drop out."""
    bridge = station_zones_df.where(F.col("station_id").isNotNull())
    return station_visits_df.join(bridge, "station_id").select("month", "zone_id", "station_id", "visits")


def _month_order():
    return Window.partitionBy("zone_id").orderBy(F.col("month").asc_nulls_last()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)


def running_peak_stations(station_visits_by_zone_df: DataFrame) -> DataFrame:
    """Active stations per zone and month and their running maximum (null month last).

    The window is partitioned by zone and holds one row per month, so its size
    grows with the number of months only.
    """
    monthly = station_visits_by_zone_df.groupBy("month", "zone_id").agg(
        F.count("station_id").alias("active_stations"), F.sum("visits").cast("long").alias("visits"))
    return monthly.withColumn("peak_stations", F.max("active_stations").over(_month_order()))


def bike_zone_months(station_visits_by_zone_df: DataFrame) -> DataFrame:
    """Monthly bike visits per zone with the peak of active stations so far."""
    peaks = running_peak_stations(station_visits_by_zone_df)
    return peaks.select("month", "zone_id", F.col("peak_stations").alias("stations"), "visits")


def business_zone_stats(businesses: DataFrame, zones: DataFrame, **pip_kwargs) -> DataFrame:
    """Mean rating, review sum and stars-weighted review sum of the businesses inside each zone."""
    points = businesses.select("longitude", "latitude").distinct()
    matched = points_in_zones(points, zones, **pip_kwargs)
    joined = businesses.join(matched, ["longitude", "latitude"])
    return joined.groupBy("zone_id").agg(
        F.avg("rating").alias("avg_rating"),
        F.sum("review_count").cast("long").alias("sum_reviews"),
        F.sum(F.col("review_count") * F.col("rating")).alias("weighted_sum_reviews"))


def attach_zone_facts(zones: DataFrame, business_stats: DataFrame) -> DataFrame:
    """Every zone with its business metrics; zones without businesses keep nulls."""
    return zones.select("zone_id", "zone_name", "borough").join(business_stats, "zone_id", "left") \
        .select("zone_id", "zone_name", "borough", "avg_rating", "sum_reviews", "weighted_sum_reviews")


def align_zone_months(taxi_months: DataFrame, bike_months: DataFrame) -> DataFrame:
    """Bike statistics attached to taxi zone-months; bike months without a taxi row are lost."""
    bike = bike_months.select("month", "zone_id", F.col("visits").alias("bike_visits"),
                              F.col("stations").alias("bike_stations"))
    return taxi_months.select("month", "zone_id", F.col("visits").alias("taxi_visits")) \
        .join(bike, ["zone_id", "month"], "left") \
        .select("month", "zone_id", "taxi_visits", "bike_visits", "bike_stations")


ZONE_STATS_COLUMNS = ["zone_id", "zone_name", "borough", "taxi_visits", "bike_visits", "bike_stations",
                      "business_avg_rating", "business_sum_reviews", "business_weighted_sum_reviews"]


def zone_stats(zones: DataFrame, aligned: DataFrame, business_stats: DataFrame,
               bike_months: DataFrame | None = None) -> DataFrame:
    """One row per zone: all-time taxi and bike visits, peak bike stations, business metrics.

    ``aligned`` holds bike statistics attached to taxi zone-months, so bike
    months without a taxi row do not count.  Passing ``bike_months`` instead
    totals bike visits and stations from the bike table on its own.  Trip
    metrics default to 0; business metrics stay null for zones without
    businesses.  Ordered by zone id.
    """
    if bike_months is None:
        totals = aligned.groupBy("zone_id").agg(
            F.sum("taxi_visits").alias("taxi_visits"), F.sum("bike_visits").alias("bike_visits"),
            F.max("bike_stations").alias("bike_stations"))
    else:
        taxi = aligned.groupBy("zone_id").agg(F.sum("taxi_visits").alias("taxi_visits"))
        bike = bike_months.groupBy("zone_id").agg(F.sum("visits").alias("bike_visits"),
                                                  F.max("stations").alias("bike_stations"))
        totals = taxi.join(bike, "zone_id", "full")
    facts = business_stats.select("zone_id", F.col("avg_rating").alias("business_avg_rating"),
                                  F.col("sum_reviews").alias("business_sum_reviews"),
                                  F.col("weighted_sum_reviews").alias("business_weighted_sum_reviews"))
    out = zones.select("zone_id", "zone_name", "borough").join(totals, "zone_id", "left").join(facts, "zone_id", "left")
    return out.select(
        "zone_id", "zone_name", "borough",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("taxi_visits", "bike_visits", "bike_stations")],
        "business_avg_rating", "business_sum_reviews", "business_weighted_sum_reviews",
    ).orderBy("zone_id")


def zone_month_totals(taxi_months: DataFrame, bike_months: DataFrame) -> DataFrame:
    """Taxi and bike visits per zone and month, each source totalled on its own (full outer join)."""
    taxi = taxi_months.where(F.col("month").isNotNull()).select("month", "zone_id", F.col("visits").alias("taxi_visits"))
    bike = bike_months.where(F.col("month").isNotNull()).select(
        "month", "zone_id", F.col("visits").alias("bike_visits"), F.col("stations").alias("bike_stations"))
    joined = taxi.join(bike, ["month", "zone_id"], "full")
    t = F.coalesce("taxi_visits", F.lit(0)).cast("long")
    b = F.coalesce("bike_visits", F.lit(0)).cast("long")
    return joined.select("month", "zone_id", t.alias("taxi_visits"), b.alias("bike_visits"),
                         F.coalesce("bike_stations", F.lit(0)).cast("long").alias("bike_stations"),
                         F.try_divide(b.cast("double"), (t + b).cast("double")).alias("bike_share"))


def zone_month_change(taxi_months: DataFrame) -> DataFrame:
    """Month-over-month change of taxi visits per zone; gaps between months are skipped."""
    w = Window.partitionBy("zone_id").orderBy(F.col("month").asc_nulls_last())
    prev = taxi_months.select("month", "zone_id", "visits",
                              F.lag("month").over(w).alias("prev_month"),
                              F.lag("visits").over(w).alias("prev_visits"))
    change = F.col("visits") - F.col("prev_visits")
    return prev.select("month", "zone_id", "visits", "prev_month", "prev_visits", change.alias("change"),
                       F.try_divide(change.cast("double"), F.col("prev_visits").cast("double")).alias("growth"))


def borough_month_rollup(taxi_months: DataFrame, zones: DataFrame) -> DataFrame:
    """Taxi visits by borough and month with borough, month and grand totals.

    ``level`` is the grouping id: 0 detail, 1 borough total, 2 month total, 3 grand total.
    """
    boroughs = zones.select("zone_id", "borough")
    joined = taxi_months.join(boroughs, "zone_id")
    return joined.cube("borough", "month").agg(
        F.grouping_id("borough", "month").cast("int").alias("level"),
        F.sum("visits").cast("long").alias("visits")).select("borough", "month", "level", "visits")
