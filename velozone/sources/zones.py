"""Zone boundary input.

A zone row holds its geometry either as ``polygon`` (rings) or as
``multipolygon`` (parts of rings), in projected map units.  Ring 0 of a part
is its shell, further rings are holes, and rings are closed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VALID_SHAPE_TYPES = ("Polygon", "MultiPolygon")


def _parts_of_rings() -> F.Column:
    return (F.when(F.col("shape_type") == "Polygon",
                   F.when(F.col("polygon").isNotNull(), F.array(F.col("polygon"))))
            .when(F.col("shape_type") == "MultiPolygon", F.col("multipolygon")))


def ingest_zones(zone_shapes: DataFrame, key: str = "objectid") -> DataFrame:
    """Zone features with their key, name, borough and projected geometry as parts of rings.

    ``key`` names the zone key field (the boundary file's ``objectid``).  Rows
    with another shape type or a missing geometry are left out; see
    :func:`rejected_zones`.
    """
    return (zone_shapes
            .select(F.col(key).alias("zone_id"), F.col("zone").alias("zone_name"), "borough", "shape_type",
                    _parts_of_rings().alias("rings"))
            .where(F.col("rings").isNotNull()))


def rejected_zones(zone_shapes: DataFrame, key: str = "objectid") -> DataFrame:
    """Rows that :func:`ingest_zones` rejects, with the reason."""
    reason = (F.when(~F.col("shape_type").isin(*VALID_SHAPE_TYPES) | F.col("shape_type").isNull(),
                     F.lit("unsupported shape type"))
              .otherwise(F.lit("missing geometry")))
    return (zone_shapes.select(F.col(key).alias("zone_id"), "shape_type", _parts_of_rings().alias("rings"))
            .where(F.col("rings").isNull())
            .select("zone_id", "shape_type", reason.alias("reason")))
