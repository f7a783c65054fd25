"""Every named query as a function of ``(spark, tables_dir)``.

Each function reads the input tables in ``tables_dir`` and returns the
query's DataFrame without running it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velozone.functions.months import bike_file_month, month_of, parse_local_time, trip_file_month
from velozone.operators import approx
from velozone.operators import businesses as biz
from velozone.operators import catchments as catch
from velozone.operators import communities as com
from velozone.operators import demand, fleet
from velozone.operators import graphs
from velozone.operators import learning as learn
from velozone.operators import planning as plan
from velozone.operators import quality as qual
from velozone.operators import geometry as geo
from velozone.operators import reports as rep
from velozone.operators import simplify
from velozone.operators import spatial as sp
from velozone.operators import statistics as st
from velozone.operators import visits as vis
from velozone.plans import jobs
from velozone.plans.layers import Layers
from velozone.session import new_run_dir
from velozone.sinks.tables import read_back, replace_table
from velozone.settings import (COORD_ERA_END, GRID_DECIMALS, KNOWN_ZONE_MAX, KNOWN_ZONE_MIN, SEARCH_LIMIT,
                               SEARCH_RADIUS_M, ZONE_ERA_END, ZONE_ERA_START)
from velozone.sources import csv_text as csvt
from velozone.sources import layouts
from velozone.sources import trips
from velozone.sources.zones import ingest_zones


def _stored(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """``df`` written to shared storage and read back, for jobs that go over it several times."""
    path = new_run_dir(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- ingestion

def ingest_bike_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bike rides once each, with a month for each end from its own timestamp and both stations."""
    return Layers(spark, tables_dir).bike_trips


def ingest_coord_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coordinate-era taxi trips once each, with their file's month and both ends' coordinates."""
    return Layers(spark, tables_dir).coord_trips


def ingest_pickup_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Single-zone for-hire trips of 2015-2016 once each, with their file's month."""
    return Layers(spark, tables_dir).pickup_trips


def ingest_zone_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone-era trips of every family from 2016-07 once each, with their file's month and both zone ids."""
    return Layers(spark, tables_dir).zone_trips


def ingest_zones_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone features with key, name, borough and projected geometry as parts of rings."""
    return ingest_zones(Layers(spark, tables_dir).inputs.zone_shapes)


def trip_file_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The month each trip file stands for, from its name, and its number of distinct lines."""
    i = Layers(spark, tables_dir).inputs
    return trips.trip_file_months(i.taxi_point_rows, i.taxi_zone_rows, i.fhv_pickup_rows, i.bike_rides)


# ---------------------------------------------------------------- trip ends and visits

def trip_endpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every zone-era and single-zone for-hire trip end, unfiltered."""
    return Layers(spark, tables_dir).trip_endpoints


def filter_known_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip ends whose zone id is a known zone."""
    return vis.filter_known_zones(Layers(spark, tables_dir).trip_endpoints)


def filter_extent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coordinate-era trip ends inside the zone map's bounding box."""
    layers = Layers(spark, tables_dir)
    return vis.filter_extent(vis.coord_endpoints(layers.coord_trips), layers.extent)


def stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct in-box bike station positions; a moved station gives one row per position."""
    return Layers(spark, tables_dir).stations


def station_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bike visits per month and station: starts in the start month, ends in the end month."""
    return Layers(spark, tables_dir).station_visits


def grid_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coordinate-era taxi visits per month and 0.001-degree grid point."""
    return Layers(spark, tables_dir).grid_visits


def zone_id_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone-era taxi visits per month and known zone."""
    return Layers(spark, tables_dir).zone_id_visits


def zone_od_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone-era trips per month between known pickup and dropoff zones."""
    return vis.zone_od_matrix(Layers(spark, tables_dir).zone_trips)


def station_od_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bike rides per start month between start and end station."""
    return vis.station_od_flows(Layers(spark, tables_dir).bike_station_trips)


def zone_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone-era pickups per zone, weekday and hour, to see when demand peaks."""
    return vis.zone_hour_profile(Layers(spark, tables_dir).inputs.taxi_zone_rows)


def station_activity_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last active month, active months and visits of every bike station."""
    return vis.station_activity_span(Layers(spark, tables_dir).station_visits)


# ---------------------------------------------------------------- geometry

def normalize_multipolygons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every zone as a multipolygon in projected units, with its counts of parts and holes."""
    return geo.normalize_multipolygons(Layers(spark, tables_dir).inputs.zone_shapes)


def reproject_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every zone vertex converted from projected feet to longitude and latitude."""
    return geo.reproject_zones(Layers(spark, tables_dir).inputs.zone_shapes)


def prepare_zone_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone table in longitude/latitude, stored (replacing any earlier one) and read back."""
    wh = jobs.Warehouse(new_run_dir(spark, "zones"))
    return jobs.prepare_zone_table(spark, Layers(spark, tables_dir).inputs.zone_shapes, wh)


def zone_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area centroid of every zone in degrees: the search points for businesses and stations."""
    return Layers(spark, tables_dir).centroids


def orient_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone geometries with shells clockwise and holes counter-clockwise."""
    return geo.orient_zones(Layers(spark, tables_dir).zones)


def zone_wkt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone geometries as WKT text, the form a relational store loads."""
    return geo.zone_wkt(Layers(spark, tables_dir).zones)


def zone_geojson(spark: SparkSession, tables_dir: str) -> DataFrame:
    """GeoJSON zone geometries, written ordered by zone id and read back."""
    path = new_run_dir(spark, "zone_geojson")
    replace_table(geo.zone_geojson(Layers(spark, tables_dir).zones), path, sort_by=["zone_id"])
    return read_back(spark, path).orderBy("zone_id")


def zone_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each published zone geometry wrapped as a GeoJSON Feature for the map layer."""
    return geo.zone_features(geo.zone_geojson(Layers(spark, tables_dir).zones))


def zone_extent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bounding box of all zones in degrees."""
    return geo.zone_extent(Layers(spark, tables_dir).zones)


def extent_center(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Midpoint of the zones' bounding box, the map's default centre."""
    return geo.extent_center(geo.zone_extent(Layers(spark, tables_dir).zones))


def zone_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display label of every zone: name, comma, borough."""
    return rep.zone_labels(Layers(spark, tables_dir).zones)


def zone_adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of zones sharing a boundary segment, for neighbourhood smoothing."""
    projected = ingest_zones(Layers(spark, tables_dir).inputs.zone_shapes).select(
        "zone_id", F.col("rings").alias("geometry"))
    return sp.zone_adjacency(projected)


# ---------------------------------------------------------------- spatial joins and statistics

def points_in_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct snapped taxi point matched to each zone whose interior contains it."""
    layers = Layers(spark, tables_dir)
    points = layers.grid_visits.select("longitude", "latitude").distinct()
    return sp.points_in_zones(points, layers.zones)


def station_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of zone and bike station whose position lies inside the zone."""
    return Layers(spark, tables_dir).station_zones


def grid_zone_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grid-point taxi visits summed per month and containing zone."""
    return Layers(spark, tables_dir).grid_zone_visits


def taxi_zone_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly taxi visits per zone over both eras."""
    return Layers(spark, tables_dir).taxi_zone_months


def station_visits_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly station visits with the zones of each station; unmapped stations drop out."""
    return Layers(spark, tables_dir).station_visits_by_zone


def running_peak_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active bike stations per zone and month with their running maximum."""
    peaks = st.running_peak_stations(Layers(spark, tables_dir).station_visits_by_zone)
    return peaks.select("month", "zone_id", "active_stations", "peak_stations")


def bike_zone_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly bike visits per zone with the peak of active stations so far."""
    return Layers(spark, tables_dir).bike_zone_months


def business_zone_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean rating, total reviews and stars-weighted reviews of the businesses in each zone."""
    return Layers(spark, tables_dir).business_zone_stats


def attach_zone_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every zone with its business metrics, null where it has none."""
    layers = Layers(spark, tables_dir)
    return st.attach_zone_facts(layers.zones, layers.business_zone_stats)


def align_zone_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bike statistics attached to taxi zone-months; bike months without taxi rows are lost."""
    return Layers(spark, tables_dir).aligned_months


def zone_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-zone table: all-time taxi visits, bike visits, peak stations and business metrics."""
    return Layers(spark, tables_dir).zone_stats


def zone_month_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Taxi and bike visits per zone and month, each source totalled on its own."""
    layers = Layers(spark, tables_dir)
    return st.zone_month_totals(layers.taxi_zone_months, layers.bike_zone_months)


def zone_month_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-over-month change of taxi visits per zone, to see where demand grows."""
    return st.zone_month_change(Layers(spark, tables_dir).taxi_zone_months)


def borough_month_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Taxi visits by borough and month with borough, month and grand totals."""
    layers = Layers(spark, tables_dir)
    return st.borough_month_rollup(layers.taxi_zone_months, layers.zones)


def moved_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station ids seen at several positions, with the number of zones they fall in."""
    layers = Layers(spark, tables_dir)
    return rep.moved_stations(layers.stations, layers.station_zones)


# ---------------------------------------------------------------- businesses

def scan_business_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business hits of every successful saved search response."""
    return Layers(spark, tables_dir).business_hits


def filter_hit_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search hits within the search radius (missing distances kept)."""
    return biz.filter_hit_distance(Layers(spark, tables_dir).business_hits).drop("name")


def keep_nearest_hit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One search hit per business: the nearest."""
    hits = biz.filter_hit_distance(Layers(spark, tables_dir).business_hits)
    return biz.keep_nearest_hit(hits).select("id", "response_id", "position", "distance", "rating",
                                             "review_count", "latitude", "longitude")


def flatten_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search hits that carry both coordinates."""
    return biz.flatten_coordinates(Layers(spark, tables_dir).business_hits).drop("name")


def prepare_business_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business table from saved search responses, stored with a point column and read back."""
    wh = jobs.Warehouse(new_run_dir(spark, "businesses"))
    stored = jobs.prepare_business_table(spark, Layers(spark, tables_dir).inputs.search_responses, wh)
    return stored.drop("geometry")


def nearest_businesses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 nearest directory businesses within 3000 m of every zone centroid."""
    layers = Layers(spark, tables_dir)
    near = sp.nearest_within(layers.centroids, layers.venues, SEARCH_RADIUS_M, SEARCH_LIMIT)
    return near.select("zone_id", F.col("rank").cast("int").alias("rank"), "business_id", "distance",
                       "rating", "review_count")


def business_coverage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directory businesses within the search radius of every centroid, and whether 50 results truncate them."""
    layers = Layers(spark, tables_dir)
    pairs = sp.within_radius(layers.centroids, layers.venues.select("business_id", "latitude", "longitude"),
                             SEARCH_RADIUS_M)
    counts = pairs.groupBy("zone_id").agg(F.count(F.lit(1)).alias("in_radius"))
    with_centroid = layers.centroids.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    out = with_centroid.select("zone_id").join(counts, "zone_id", "left") \
        .select("zone_id", F.coalesce("in_radius", F.lit(0)).cast("long").alias("in_radius"))
    return out.withColumn("truncated", F.col("in_radius") > SEARCH_LIMIT)


def nearest_station_to_centroid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest bike station to every zone centroid and its distance."""
    layers = Layers(spark, tables_dir)
    known = layers.stations.where(F.col("station_id").isNotNull())
    best = sp.nearest_any(layers.centroids, known)
    return best.select("zone_id", "station_id", "distance")


# ---------------------------------------------------------------- reports

def zone_metric_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The data behind each map layer: one row per displayed metric and zone."""
    return rep.zone_metric_layers(Layers(spark, tables_dir).zone_stats)


def top_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 15 zones with the highest value of each displayed metric."""
    return rep.top_zones(rep.zone_metric_layers(Layers(spark, tables_dir).zone_stats))


def demand_coverage_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zones ranked by taxi demand per bike station, where demand outstrips coverage."""
    return rep.demand_coverage_gap(Layers(spark, tables_dir).zone_stats)


def venue_latest_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest version of every business, merged into a fresh stored directory table."""
    root = new_run_dir(spark, "venues")
    return jobs.merge_venue_directory(spark, Layers(spark, tables_dir).inputs.venue_directory, root)


# ---------------------------------------------------------------- quality

def _split_by_reason(spark: SparkSession, checked: DataFrame, label: str) -> DataFrame:
    """Store valid rows and quarantined rows (with reason) as two tables; return every row's verdict.

    The checked rows are stored once, and both tables and the verdicts read
    that copy, so each row lands in exactly one table.
    """
    root = new_run_dir(spark, label)
    replace_table(checked, f"{root}/checked")
    stored = spark.read.parquet(f"{root}/checked")
    replace_table(stored.where(F.col("reason").isNull()).drop("reason"), f"{root}/clean")
    replace_table(stored.where(F.col("reason").isNotNull()), f"{root}/quarantine")
    return stored.select("source_file", "line_no", "reason")


def late_trip_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trip file: rows whose own time falls before, after or outside the file's month."""
    i = Layers(spark, tables_dir).inputs
    timed = (i.taxi_point_rows.select("source_file", "line_no", F.col("pickup_datetime").alias("row_time"))
             .unionByName(i.taxi_zone_rows.select("source_file", "line_no", F.col("pickup_datetime").alias("row_time")))
             .unionByName(i.fhv_pickup_rows.select("source_file", "line_no", F.col("pickup_date").alias("row_time"))))
    return qual.late_trip_rows(timed)


def duplicate_trip_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip files holding lines delivered more than once, with their extra copies."""
    i = Layers(spark, tables_dir).inputs
    parts = [qual.duplicate_trip_rows(getattr(i, t).select("source_file", "line_no"), t)
             for t in ("taxi_point_rows", "taxi_zone_rows", "fhv_pickup_rows", "bike_rides")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def trip_row_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coordinate-era trips with their first failed rule; clean and quarantined rows are stored apart."""
    checked = qual.coord_trip_reasons(Layers(spark, tables_dir).inputs.taxi_point_rows)
    return _split_by_reason(spark, checked, "trip_quarantine")


def bike_ride_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bike rides with their first failed rule; clean and quarantined rides are stored apart."""
    checked = qual.bike_ride_reasons(Layers(spark, tables_dir).inputs.bike_rides)
    return _split_by_reason(spark, checked, "ride_quarantine")


# ---------------------------------------------------------------- raw files

def scan_trip_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone-era yellow and green rows parsed from raw delivered lines with a positional schema."""
    return csvt.scan_trip_csv(Layers(spark, tables_dir).inputs.trip_file_lines)


def select_archive_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which members of the delivered archives the extraction takes."""
    return csvt.select_archive_members(Layers(spark, tables_dir).inputs.trip_file_lines)


def extract_trip_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the used archive members; each member is also written as its own CSV file."""
    extracted = csvt.extract_trip_archives(Layers(spark, tables_dir).inputs.trip_file_lines)
    csvt.write_members(extracted, new_run_dir(spark, "members"))
    return extracted


def profile_csv_schemas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered CSV file and header position: the name and narrowest type of its values."""
    return csvt.profile_csv_schemas(Layers(spark, tables_dir).inputs.trip_file_lines)


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header variants of the delivered files per family, with their month ranges."""
    return csvt.schema_drift_report(Layers(spark, tables_dir).inputs.trip_file_lines)


def trip_file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered CSV file: lines, and blank, short and over-long rows."""
    return csvt.trip_file_inventory(Layers(spark, tables_dir).inputs.trip_file_lines)


# ---------------------------------------------------------------- approximations

def approx_grid_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of occupied grid points per month, from sketches."""
    rows = Layers(spark, tables_dir).inputs.taxi_point_rows.select(
        "source_file", "line_no", trip_file_month("source_file").alias("month"),
        "pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude") \
        .where(F.col("month") <= COORD_ERA_END)
    ends = vis.filter_extent(vis.coord_endpoints(rows))
    snapped = ends.select("month", F.round("longitude", GRID_DECIMALS).alias("longitude"),
                          F.round("latitude", GRID_DECIMALS).alias("latitude"))
    return approx.approx_grid_cells(snapped)


def approx_trip_distance_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile trip distance per month."""
    rows = Layers(spark, tables_dir).inputs.taxi_zone_rows
    trips_ = trips.distinct_trips(rows.select("source_file", "line_no", "trip_distance")) \
        .where(F.col("trip_distance").isNotNull() & ~F.isnan("trip_distance") & (F.col("trip_distance") >= 0)) \
        .select(trip_file_month("source_file").alias("month"), "trip_distance")
    return approx.approx_quantiles(trips_, "month", "trip_distance", {"p50": 0.5, "p90": 0.9, "p99": 0.99})


def approx_ride_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles of bike ride duration per start month."""
    rides = Layers(spark, tables_dir).inputs.bike_rides
    cols = trips.distinct_trips(rides.select("source_file", "line_no", "starttime", "tripduration"))
    valid = cols.select(month_of(parse_local_time("starttime")).alias("month"), "tripduration") \
        .where(F.col("month").isNotNull() & F.col("tripduration").isNotNull())
    return approx.approx_quantiles(valid, "month", "tripduration", {"p25": 0.25, "p50": 0.5, "p75": 0.75})


def approx_pickup_heavy_hitters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zones taking more than 1% of zone-era pickups, counted in one pass."""
    rows = Layers(spark, tables_dir).inputs.taxi_zone_rows
    pickups = trips.distinct_trips(rows.select("source_file", "line_no", "pu_location_id")) \
        .where(F.col("pu_location_id").isNotNull()).select(F.col("pu_location_id").alias("zone_id"))
    return approx.approx_pickup_heavy_hitters(pickups)


# ---------------------------------------------------------------- graphs and models

def zone_flow_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of zones in the pickup-to-dropoff flow graph."""
    od = vis.zone_od_matrix(Layers(spark, tables_dir).zone_trips)
    edges = od.groupBy(F.col("pickup_zone_id").alias("src"), F.col("dropoff_zone_id").alias("dst")) \
        .agg(F.sum("trips").cast("double").alias("weight"))
    nodes = spark.range(KNOWN_ZONE_MIN, KNOWN_ZONE_MAX + 1).select(F.col("id").cast("int").alias("node"))
    ranks = graphs.pagerank(edges, nodes)
    return ranks.select(F.col("node").alias("zone_id"), "score")


def station_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Nodes and edges are distinct sets, which repeated deliveries cannot change: no trip de-duplication.
    """Bike stations grouped into networks connected by at least one ride."""
    bikes = Layers(spark, tables_dir).inputs.bike_rides.select(
        F.col("start_station_id").alias("start_id"), F.col("end_station_id").alias("end_id"))
    nodes = bikes.select(F.col("start_id").alias("node")).unionByName(bikes.select(F.col("end_id").alias("node"))) \
        .where(F.col("node").isNotNull()).distinct()
    edges = bikes.where(F.col("start_id").isNotNull() & F.col("end_id").isNotNull()) \
        .select(F.col("start_id").alias("a"), F.col("end_id").alias("b")).distinct()
    comps = graphs.connected_components(edges, nodes)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comps.join(sizes, "component").select(F.col("node").alias("station_id"), "component", "size")


def zone_demand_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zones grouped by their hour-of-week pickup profile with k-means."""
    profile = _stored(spark, vis.zone_hour_profile(Layers(spark, tables_dir).inputs.taxi_zone_rows), "profiles")
    return learn.zone_demand_clusters(learn.hour_of_week_profiles(profile))


def bike_demand_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bike visits per zone-month predicted from taxi visits, business metrics and month."""
    layers = Layers(spark, tables_dir)
    totals = st.zone_month_totals(layers.taxi_zone_months, layers.bike_zone_months)
    return learn.bike_demand_model(totals, layers.business_zone_stats)


def zone_month_bike_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next month's bike visits per zone, and the last year's as the same model would have forecast them."""
    layers = Layers(spark, tables_dir)
    month = F.nullif(bike_file_month("source_file"), F.lit(""))
    first, last = layers.inputs.bike_rides.select(F.min(month), F.max(month)).first()
    totals = st.zone_month_totals(layers.taxi_zone_months, layers.bike_zone_months)
    history = learn.forecast_features(layers.zones, totals, layers.business_zone_stats, first, last)
    return learn.zone_month_bike_forecast(_stored(spark, history, "forecast"))


# ---------------------------------------------------------------- stored layers

def _refreshed(spark: SparkSession, tables_dir: str, label: str) -> tuple[DataFrame, "jobs.Warehouse"]:
    wh = jobs.Warehouse(new_run_dir(spark, label))
    return jobs.refresh_all_layers(spark, Layers(spark, tables_dir).inputs, wh), wh


def reduce_trip_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the trip reduction and list its four stored staging tables with their row counts."""
    wh = jobs.Warehouse(new_run_dir(spark, "reduce"))
    paths = jobs.reduce_trip_files(spark, Layers(spark, tables_dir).inputs, wh)
    parts = [spark.read.parquet(p).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows")
             for n, p in paths.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def build_zone_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone statistics computed through every stored intermediate table."""
    wh = jobs.Warehouse(new_run_dir(spark, "zone_statistics"))
    inputs = Layers(spark, tables_dir).inputs
    jobs.prepare_zone_table(spark, inputs.zone_shapes, wh)
    jobs.prepare_business_table(spark, inputs.search_responses, wh)
    jobs.reduce_trip_files(spark, inputs, wh)
    return jobs.build_zone_statistics(spark, wh)


def refresh_all_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One full rebuild from raw inputs to the published per-zone table."""
    return _refreshed(spark, tables_dir, "refresh")[0]


def read_published_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored per-zone table as published, read back with its declared types."""
    _, wh = _refreshed(spark, tables_dir, "published")
    return jobs.read_published_zone_stats(spark, wh)


def publish_dashboard_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map-layer rows with top-15 ranks, built only from the stored published tables."""
    _, wh = _refreshed(spark, tables_dir, "dashboard")
    return jobs.publish_dashboard_data(spark, wh)


def write_staging_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the four staging tables and confirm each reads back unchanged."""
    wh = jobs.Warehouse(new_run_dir(spark, "staging"))
    return jobs.write_staging_tables(spark, Layers(spark, tables_dir).inputs, wh)


def write_geometry_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the zone and business tables; return the zone table read back."""
    wh = jobs.Warehouse(new_run_dir(spark, "geometry"))
    return jobs.write_geometry_tables(spark, Layers(spark, tables_dir).inputs, wh)


def replace_layer_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the stored monthly taxi table as a whole, partitioned by month, and read it back."""
    path = new_run_dir(spark, "taxi_zone_months")
    return jobs.replace_layer_table(spark, Layers(spark, tables_dir).taxi_zone_months, path)


def simplified_zone_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The zone map with fewer vertices, each border simplified alike for both of its zones."""
    layers = Layers(spark, tables_dir)
    projected = ingest_zones(layers.inputs.zone_shapes).select("zone_id", F.col("rings").alias("geometry"))
    return simplify.simplified_zone_map(projected, layers.zones)


# ---------------------------------------------------------------- coverage

def zone_neighbour_smoothing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone metrics beside their mean over the zone and its boundary neighbours."""
    layers = Layers(spark, tables_dir)
    projected = ingest_zones(layers.inputs.zone_shapes).select("zone_id", F.col("rings").alias("geometry"))
    return rep.zone_neighbour_smoothing(layers.zone_stats, sp.zone_adjacency(projected))


def station_walk_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each zone's 0.001-degree grid points within 300 m of a bike station."""
    layers = Layers(spark, tables_dir)
    return sp.station_walk_coverage(layers.zones, layers.stations)


def zone_coverage_priority(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zones ranked by taxi demand beyond 300 m of any bike station: where new stations would reach most riders."""
    layers = Layers(spark, tables_dir)
    return rep.zone_coverage_priority(layers.zone_stats, sp.station_walk_coverage(layers.zones, layers.stations))


def delivered_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Taxi and for-hire trips of every file layout, read from delivered CSV text."""
    return layouts.delivered_trips(Layers(spark, tables_dir).inputs.trip_file_lines)


def reduce_delivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four staging tables reduced from the raw text of delivered taxi files and bike archives."""
    wh = jobs.Warehouse(new_run_dir(spark, "delivered"))
    return jobs.reduce_delivered_files(spark, Layers(spark, tables_dir).inputs.trip_file_lines, wh)


# ---------------------------------------------------------------- planning the bike network

def station_dock_needs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bikes and free docks each station needs at the start of a day so that it never runs empty or full."""
    return plan.station_dock_needs(Layers(spark, tables_dir).inputs.bike_rides)


def zone_pair_bike_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Taxi trips and bike rides from zone to zone, to find routes taken by taxi but hardly by bike."""
    layers = Layers(spark, tables_dir)
    return plan.zone_pair_bike_share(layers.zone_trips, layers.bike_trips, layers.stations, layers.zones,
                                     ZONE_ERA_START, ZONE_ERA_END)


def trip_end_accounting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many trip ends of each source and month reach the zone statistics, and why the others do not."""
    layers = Layers(spark, tables_dir)
    return plan.trip_end_accounting(vis.coord_endpoints(layers.coord_trips), layers.zone_trips, layers.pickup_trips,
                                    layers.station_visits, layers.stations, layers.station_zones, layers.zones)


def next_station_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 15 sites where new bike stations would reach the most taxi demand that no station serves."""
    layers = Layers(spark, tables_dir)
    points = _stored(spark, plan.demand_points(layers.grid_visits, layers.zones), "demand_points")
    return plan.next_station_sites(spark, _stored(spark, plan.site_candidates(points, layers.stations), "sites"))


def station_catchments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land and taxi demand nearest to each bike station, to see which have too much to cover."""
    layers = Layers(spark, tables_dir)
    projected = ingest_zones(layers.inputs.zone_shapes).select("zone_id", F.col("rings").alias("geometry"))
    visits = _stored(spark, layers.grid_visits.groupBy("longitude", "latitude").agg(F.sum("visits").alias("visits")), "visited_points")
    inside = sp.points_in_zones(visits.select("longitude", "latitude"), layers.zones).select("longitude", "latitude").distinct()
    return catch.station_catchments(layers.stations, projected, visits.join(inside, ["longitude", "latitude"]))


def station_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of stations that exchange most rides among themselves, as areas that one crew can keep balanced."""
    flows = vis.station_od_flows(Layers(spark, tables_dir).bike_station_trips)
    links = flows.select(F.col("start_id").alias("a"), F.col("end_id").alias("b"), F.col("rides").alias("weight"))
    return com.communities(links).withColumnRenamed("node", "station_id")


# ---------------------------------------------------------------- the bike fleet

def rides_under_way(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most bikes on the road at once on each day, when that was, and the hours ridden."""
    return fleet.rides_under_way(Layers(spark, tables_dir).inputs.bike_rides)


def bike_relocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bikes that were moved between rides, per month and pair of stations."""
    return fleet.bike_relocations(Layers(spark, tables_dir).inputs.bike_rides)


def station_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each bike station stood where."""
    return fleet.station_history(Layers(spark, tables_dir).inputs.bike_rides)


def bike_time_savings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Taxi trips that took longer than the usual bike ride between the same zones."""
    layers = Layers(spark, tables_dir)
    return fleet.bike_time_savings(layers.inputs.taxi_zone_rows, layers.inputs.bike_rides, layers.stations, layers.zones)


# ---------------------------------------------------------------- unusual demand

def demand_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months in which a zone's taxi demand moved to a lasting new level."""
    return demand.demand_breaks(Layers(spark, tables_dir).taxi_zone_months)


def demand_hot_spots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zones surrounded by more, or less, taxi demand than chance would explain."""
    layers = Layers(spark, tables_dir)
    shapes = layers.inputs.zone_shapes
    projected = ingest_zones(shapes).select("zone_id", F.col("rings").alias("geometry"))
    return demand.demand_hot_spots(shapes.select(F.col("objectid").alias("zone_id")), layers.taxi_zone_months, sp.zone_adjacency(projected))


def expected_zone_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips between zones beside what departures, arrivals and distance would lead one to expect."""
    layers = Layers(spark, tables_dir)
    flows = vis.zone_od_matrix(layers.zone_trips)
    return demand.expected_zone_flows(flows.withColumnsRenamed({"pickup_zone_id": "from_zone_id", "dropoff_zone_id": "to_zone_id"}), layers.centroids)
