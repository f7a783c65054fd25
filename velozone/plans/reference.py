"""Reference SQL for queries whose result plain SQL can state.

The statements live in ``sql/<what it computes>.sql`` and run on DuckDB over
the input tables registered as views under their own names.  ``{{name}}``
inside a statement inlines another statement as a subquery.  They serve as
independent checks of the Spark plans, written without any of their code.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"

# Query name -> statement that states its result.
QUERY_SQL = {
    "ingest_bike_trips": "bike_trips",
    "ingest_coord_trips": "coord_trips",
    "ingest_pickup_trips": "pickup_trips",
    "ingest_zone_trips": "zone_trips",
    "trip_endpoints": "trip_endpoints",
    "filter_known_zones": "known_zone_endpoints",
    "zone_id_visits": "zone_id_visits",
    "filter_extent": "extent_endpoints",
    "grid_visits": "grid_visits",
    "stations": "stations",
    "station_visits": "station_visits",
    "zone_od_matrix": "zone_od_matrix",
    "station_od_flows": "station_od_flows",
    "zone_hour_profile": "zone_hour_profile",
    "station_activity_span": "station_activity_span",
    "scan_business_hits": "business_hits",
    "filter_hit_distance": "near_hits",
    "keep_nearest_hit": "nearest_hit_per_business",
    "flatten_coordinates": "located_hits",
    "prepare_business_table": "business_table",
    "venue_latest_versions": "venue_latest_versions",
    "trip_file_months": "trip_file_months",
    "scan_trip_csv": "zone_era_csv_rows",
    "select_archive_members": "archive_members",
    "extract_trip_archives": "extracted_member_lines",
    "trip_file_inventory": "file_line_inventory",
    "late_trip_rows": "late_rows_per_file",
    "duplicate_trip_rows": "repeated_deliveries",
    "trip_row_quarantine": "coord_trip_verdicts",
    "bike_ride_quarantine": "bike_ride_verdicts",
    "zone_labels": "zone_display_labels",
    "schema_drift_report": "header_variants",
    "reproject_zones": "zone_vertices_degrees",
    "zone_extent": "zone_bounds",
    "extent_center": "zone_bounds_center",
    "points_in_zones": "grid_points_in_zones",
    "grid_zone_visits": "grid_zone_visits",
    "taxi_zone_months": "taxi_zone_months",
    "station_zones": "station_zone_pairs",
    "station_visits_by_zone": "station_visits_in_zones",
    "running_peak_stations": "running_peak_stations",
    "bike_zone_months": "bike_zone_months",
    "business_zone_stats": "business_zone_stats",
    "attach_zone_facts": "zones_with_business_facts",
    "align_zone_months": "aligned_zone_months",
    "zone_stats": "zone_stats",
    "zone_month_totals": "zone_month_totals",
    "zone_month_change": "zone_month_change",
    "borough_month_rollup": "borough_month_totals",
    "moved_stations": "moved_station_zones",
    "demand_coverage_gap": "coverage_gap_ranks",
    "zone_centroids": "zone_centroid_points",
    "nearest_businesses": "nearest_centroid_businesses",
    "business_coverage_counts": "centroid_business_counts",
    "nearest_station_to_centroid": "nearest_centroid_station",
    "zone_metric_layers": "zone_metric_layers",
    "top_zones": "top_metric_zones",
    "publish_dashboard_data": "dashboard_layers",
    "read_published_tables": "zone_stats",
    "build_zone_statistics": "zone_stats",
    "refresh_all_layers": "zone_stats",
    "replace_layer_table": "taxi_zone_months",
    "zone_adjacency": "shared_zone_boundaries",
    "station_dock_needs": "station_day_balances",
    "zone_pair_bike_share": "taxi_and_bike_zone_pairs",
    "trip_end_accounting": "trip_end_fates",
    "rides_under_way": "rides_on_the_road",
    "bike_relocations": "bike_moves_between_rides",
    "station_history": "station_versions",
    "bike_time_savings": "taxi_trips_slower_than_bikes",
}


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def reference_sql(statement: str) -> str:
    """The SQL text of ``statement`` with every ``{{name}}`` inlined."""
    text = _strip_comments((SQL_DIR / f"{statement}.sql").read_text())
    return re.sub(r"\{\{(\w+)\}\}", lambda m: reference_sql(m.group(1)), text).strip()


def query_reference_sql(query: str) -> str:
    return reference_sql(QUERY_SQL[query])
