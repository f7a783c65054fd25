"""Named intermediate layers built from an input folder.

``Layers`` wires the operators together once per input folder, so each
query below asks for the layer it needs and shares its upstream plan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velozone.operators import businesses as biz
from velozone.operators import geometry as geo
from velozone.operators import statistics as st
from velozone.operators import visits as vis
from velozone.session import ensure_checkpoint_dir
from velozone.sources import businesses as bsrc
from velozone.sources import trips
from velozone.sources.tables import Inputs
from velozone.settings import DEFAULT_EXTENT


class Layers:
    """Lazily built DataFrames for one folder of input tables."""

    def __init__(self, spark: SparkSession, tables_dir: str, extent=DEFAULT_EXTENT):
        self.spark = spark
        self.inputs = Inputs(spark, tables_dir)
        self.extent = extent

    # staging ---------------------------------------------------------------
    @cached_property
    def coord_trips(self) -> DataFrame:
        return trips.ingest_coord_trips(self.inputs.taxi_point_rows)

    @cached_property
    def zone_trips(self) -> DataFrame:
        return trips.ingest_zone_trips(self.inputs.taxi_zone_rows)

    @cached_property
    def pickup_trips(self) -> DataFrame:
        return trips.ingest_pickup_trips(self.inputs.fhv_pickup_rows)

    @cached_property
    def bike_trips(self) -> DataFrame:
        return trips.ingest_bike_trips(self.inputs.bike_rides)

    @cached_property
    def stations(self) -> DataFrame:
        rides = self.inputs.bike_rides.select(
            F.col("start_station_id").alias("start_id"), F.col("start_station_latitude").alias("start_latitude"),
            F.col("start_station_longitude").alias("start_longitude"), F.col("end_station_id").alias("end_id"),
            F.col("end_station_latitude").alias("end_latitude"), F.col("end_station_longitude").alias("end_longitude"))
        return vis.stations(rides, self.extent)

    @cached_property
    def bike_station_trips(self) -> DataFrame:
        """Rides with months and station ids only, so the de-duplication shuffle carries no positions."""
        cols = trips.bike_trip_columns(self.inputs.bike_rides).select(
            "source_file", "line_no", "start_month", "end_month", "start_id", "end_id")
        return trips.distinct_trips(cols)

    @cached_property
    def station_visits(self) -> DataFrame:
        return vis.station_visits(self.bike_station_trips)

    @cached_property
    def grid_visits(self) -> DataFrame:
        return vis.grid_visits(self.coord_trips, self.extent)

    @cached_property
    def trip_endpoints(self) -> DataFrame:
        return vis.trip_endpoints(self.zone_trips, self.pickup_trips)

    @cached_property
    def zone_id_visits(self) -> DataFrame:
        return vis.zone_id_visits(vis.filter_known_zones(self.trip_endpoints))

    # zones and businesses --------------------------------------------------
    def _computed_once(self, df: DataFrame) -> DataFrame:
        """``df`` as a checkpoint: Spark would work out long geometry expressions anew wherever a join uses them."""
        ensure_checkpoint_dir(self.spark)
        return df.checkpoint()

    @cached_property
    def zones(self) -> DataFrame:
        return self._computed_once(geo.prepare_zone_table(self.inputs.zone_shapes))

    @cached_property
    def centroids(self) -> DataFrame:
        return self._computed_once(geo.zone_centroids(self.zones))

    @cached_property
    def business_hits(self) -> DataFrame:
        return bsrc.scan_business_hits(self.inputs.search_responses)

    @cached_property
    def businesses(self) -> DataFrame:
        return biz.prepare_business_table(self.business_hits)

    @cached_property
    def venues(self) -> DataFrame:
        return bsrc.venue_latest_versions(self.inputs.venue_directory)

    # geo-joined and statistics ----------------------------------------------
    @cached_property
    def station_zones(self) -> DataFrame:
        return st.station_zones(self.stations, self.zones)

    @cached_property
    def grid_zone_visits(self) -> DataFrame:
        return st.grid_zone_visits(self.grid_visits, self.zones)

    @cached_property
    def taxi_zone_months(self) -> DataFrame:
        return st.taxi_zone_months(self.grid_zone_visits, self.zone_id_visits)

    @cached_property
    def station_visits_by_zone(self) -> DataFrame:
        return st.station_visits_by_zone(self.station_visits, self.station_zones)

    @cached_property
    def bike_zone_months(self) -> DataFrame:
        return st.bike_zone_months(self.station_visits_by_zone)

    @cached_property
    def business_zone_stats(self) -> DataFrame:
        return st.business_zone_stats(self.businesses, self.zones)

    @cached_property
    def aligned_months(self) -> DataFrame:
        return st.align_zone_months(self.taxi_zone_months, self.bike_zone_months)

    @cached_property
    def zone_stats(self) -> DataFrame:
        return st.zone_stats(self.zones, self.aligned_months, self.business_zone_stats)
