"""Trip ends and visit counts.

A visit is one end of a trip.  These operators turn trips into ends, filter
them by box or known zone id, and count them per month and station, grid
point or zone.  Filters come straight after the ends are produced and before
any shuffle; each count is one ``groupBy`` whose partial aggregation runs
map-side, so only one row per key and task crosses the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velozone.functions.geo import in_extent, snap
from velozone.settings import DEFAULT_EXTENT, GRID_DECIMALS, KNOWN_ZONE_MAX, KNOWN_ZONE_MIN


def _count(df: DataFrame, keys: list[str], name: str = "visits") -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


# ---------------------------------------------------------------- zone-id era

def trip_endpoints(zone_trips: DataFrame, pickup_trips: DataFrame) -> DataFrame:
    """One row per trip end: two per zone-era trip, one per single-zone for-hire trip.

    Nothing is filtered; null and unknown zone ids stay.
    """
    both = zone_trips.select(
        "source_file", "line_no",
        F.inline(F.array(
            F.struct(F.lit("pickup").alias("end"), F.col("month"), F.col("pickup_zone_id").alias("zone_id")),
            F.struct(F.lit("dropoff").alias("end"), F.col("month"), F.col("dropoff_zone_id").alias("zone_id")),
        )),
    )
    single = pickup_trips.select("source_file", "line_no", F.lit("pickup").alias("end"), "month", "zone_id")
    return both.unionByName(single)


def filter_known_zones(ends: DataFrame, lo: int = KNOWN_ZONE_MIN, hi: int = KNOWN_ZONE_MAX,
                       column: str = "zone_id") -> DataFrame:
    """Keep rows whose zone id is a known zone (nulls and unknown ids drop out)."""
    return ends.where(F.col(column).between(lo, hi))


def zone_id_visits(known_ends: DataFrame) -> DataFrame:
    """Visits per month and zone id; a trip with both ends in one zone counts twice."""
    return _count(known_ends, ["month", "zone_id"])


def zone_od_matrix(zone_trips: DataFrame, lo: int = KNOWN_ZONE_MIN, hi: int = KNOWN_ZONE_MAX) -> DataFrame:
    """Trips per month between known pickup and dropoff zones."""
    known = zone_trips.where(F.col("pickup_zone_id").between(lo, hi) & F.col("dropoff_zone_id").between(lo, hi))
    return _count(known, ["month", "pickup_zone_id", "dropoff_zone_id"], "trips")


def zone_hour_profile(taxi_zone_rows: DataFrame, lo: int = KNOWN_ZONE_MIN, hi: int = KNOWN_ZONE_MAX) -> DataFrame:
    """Pickups per zone, weekday (1 = Monday .. 7 = Sunday) and hour of the local pickup time.

    Only the four needed columns enter the de-duplication shuffle.
    """
    from velozone.sources.trips import distinct_trips

    trips = distinct_trips(taxi_zone_rows.select("source_file", "line_no", "pickup_datetime", "pu_location_id"))
    valid = trips.where(F.col("pickup_datetime").isNotNull() & F.col("pu_location_id").between(lo, hi))
    slots = valid.select(
        F.col("pu_location_id").alias("zone_id"),
        (F.weekday("pickup_datetime") + 1).alias("weekday"),
        F.hour("pickup_datetime").alias("hour"),
    )
    return _count(slots, ["zone_id", "weekday", "hour"], "pickups")


# ---------------------------------------------------------- coordinate era

def coord_endpoints(coord_trips: DataFrame) -> DataFrame:
    """Pickup and dropoff of each coordinate-era trip as separate rows, in one scan."""
    return coord_trips.select(
        "source_file", "line_no",
        F.inline(F.array(
            F.struct(F.lit("pickup").alias("end"), F.col("month"),
                     F.col("pickup_longitude").alias("longitude"), F.col("pickup_latitude").alias("latitude")),
            F.struct(F.lit("dropoff").alias("end"), F.col("month"),
                     F.col("dropoff_longitude").alias("longitude"), F.col("dropoff_latitude").alias("latitude")),
        )),
    )


def filter_extent(ends: DataFrame, extent=DEFAULT_EXTENT, lon: str = "longitude", lat: str = "latitude") -> DataFrame:
    """Keep ends inside the box, bounds included; null coordinates drop out."""
    return ends.where(in_extent(F.col(lon), F.col(lat), extent))


def grid_visits(coord_trips: DataFrame, extent=DEFAULT_EXTENT, decimals: int = GRID_DECIMALS) -> DataFrame:
    """In-box ends per month and grid point.

    The box is tested on raw coordinates, then coordinates are snapped and
    counted.  Snapping before the shuffle bounds the output by the number of
    grid points in the box per month, whatever the trip volume.
    """
    ends = filter_extent(coord_endpoints(coord_trips), extent)
    snapped = ends.select("month",
                          snap(F.col("longitude"), decimals).alias("longitude"),
                          snap(F.col("latitude"), decimals).alias("latitude"))
    return _count(snapped, ["month", "longitude", "latitude"])


# ---------------------------------------------------------------- bikes

def bike_endpoints(bike_trips: DataFrame) -> DataFrame:
    """Start and end of each ride as rows of (month, station_id, latitude, longitude)."""
    return bike_trips.select(F.inline(F.array(
        F.struct(F.col("start_month").alias("month"), F.col("start_id").alias("station_id"),
                 F.col("start_latitude").alias("latitude"), F.col("start_longitude").alias("longitude")),
        F.struct(F.col("end_month").alias("month"), F.col("end_id").alias("station_id"),
                 F.col("end_latitude").alias("latitude"), F.col("end_longitude").alias("longitude")),
    )))


def station_positions(bike_trips: DataFrame) -> DataFrame:
    """Start and end station of each ride as rows of (station_id, latitude, longitude)."""
    return bike_trips.select(F.inline(F.array(
        F.struct(F.col("start_id").alias("station_id"), F.col("start_latitude").alias("latitude"),
                 F.col("start_longitude").alias("longitude")),
        F.struct(F.col("end_id").alias("station_id"), F.col("end_latitude").alias("latitude"),
                 F.col("end_longitude").alias("longitude")),
    )))


def stations(bike_trips: DataFrame, extent=DEFAULT_EXTENT) -> DataFrame:
    """Distinct in-box ``(station_id, latitude, longitude)`` over both ends.

    Repeated deliveries cannot change a distinct set, so this accepts raw ride
    columns as well as de-duplicated trips and needs only one shuffle.
    """
    return filter_extent(station_positions(bike_trips), extent).distinct()


def station_visits(bike_trips: DataFrame) -> DataFrame:
    """Starts counted in the start month plus ends counted in the end month, per station.

    No filter: a null month or station id forms its own group.
    """
    ends = bike_trips.select(F.inline(F.array(
        F.struct(F.col("start_month").alias("month"), F.col("start_id").alias("station_id")),
        F.struct(F.col("end_month").alias("month"), F.col("end_id").alias("station_id")))))
    return _count(ends, ["month", "station_id"])


def station_od_flows(bike_trips: DataFrame) -> DataFrame:
    """Rides per start month between start and end station; round trips included."""
    rides = bike_trips.where(F.col("start_month").isNotNull() & F.col("start_id").isNotNull()
                             & F.col("end_id").isNotNull())
    return _count(rides.select(F.col("start_month").alias("month"), "start_id", "end_id"),
                  ["month", "start_id", "end_id"], "rides")


def station_activity_span(station_visits_df: DataFrame) -> DataFrame:
    """First and last active month, number of active months and total visits per station."""
    known = station_visits_df.where(F.col("month").isNotNull() & F.col("station_id").isNotNull())
    return known.groupBy("station_id").agg(
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.count_distinct("month").alias("active_months"),
        F.sum("visits").alias("visits"),
    )
