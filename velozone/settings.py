"""City-specific parameters.  Every operator takes these as arguments and
defaults to the values below, which describe the New York taxi-zone map."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Extent:
    """Bounding box in degrees; trip ends outside it are dropped."""

    xmin: float
    ymin: float
    xmax: float
    ymax: float


# Bounding box of the taxi-zone map in longitude/latitude (WGS84 degrees).
DEFAULT_EXTENT = Extent(
    xmin=-74.2555913631521,
    ymin=40.4961153951704,
    xmax=-73.7000090639354,
    ymax=40.9155327770026,
)

# Zone ids 1..263 are real zones; 264/265 mean "unknown" and 0 occurs in raw data.
KNOWN_ZONE_MIN = 1
KNOWN_ZONE_MAX = 263

# Trip coordinates are snapped to a 0.001 degree grid before the spatial join.
GRID_DECIMALS = 3

# Business search: radius in metres and number of results per search point.
SEARCH_RADIUS_M = 3000.0
SEARCH_LIMIT = 50

# Mean Earth radius (IUGG) used for great-circle distances, in metres.
EARTH_RADIUS_M = 6371008.8

# First and last month of the zone-id era of taxi files; earlier files carry coordinates.
ZONE_ERA_START = "2016-07"
ZONE_ERA_END = "2019-12"
COORD_ERA_END = "2016-06"

# Bike ride timestamps appear in these layouts over the years (Spark datetime patterns).
BIKE_TIME_FORMATS = (
    "M/d/yyyy H:mm:ss",
    "M/d/yyyy H:mm",
    "yyyy-MM-dd HH:mm:ss",
    "yyyy-MM-dd HH:mm:ss.SSSSSS",
)

# Bike archives of this prefix hold a combined multi-month dump that is skipped.
SKIPPED_ARCHIVE_PREFIX = "201307-201402"


@dataclass(frozen=True)
class LambertConformalConic:
    """Two-standard-parallel Lambert conformal conic projection on an ellipsoid.

    Angles are in degrees, false origin and ``unit_m`` (metres per map unit)
    describe the projected coordinates.
    """

    a: float
    inv_f: float
    lat1: float
    lat2: float
    lat0: float
    lon0: float
    false_easting_m: float
    false_northing_m: float
    unit_m: float


# The boundary file's projection: NAD83 / New York Long Island in US survey feet
# (GRS80; standard parallels 41 deg 02 min and 40 deg 40 min N; origin 40 deg 10 min N,
# 74 deg W; false easting 984250 ft = 300000 m).  The datum shift to WGS84 is ignored.
NY_LONG_ISLAND_FTUS = LambertConformalConic(
    a=6378137.0,
    inv_f=298.257222101,
    lat1=41.0 + 2.0 / 60.0,
    lat2=40.0 + 40.0 / 60.0,
    lat0=40.0 + 10.0 / 60.0,
    lon0=-74.0,
    false_easting_m=300000.0,
    false_northing_m=0.0,
    unit_m=1200.0 / 3937.0,
)
