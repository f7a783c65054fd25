"""Cleaning of business search hits into the business table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velozone.settings import SEARCH_RADIUS_M


def filter_hit_distance(hits: DataFrame, radius_m: float = SEARCH_RADIUS_M) -> DataFrame:
    """Drop hits farther than the search radius.

    Only ``distance > radius`` is dropped: a hit at exactly the radius, with
    no distance or with NaN stays (Spark orders NaN above every number, so it
    is excluded from the comparison explicitly).
    """
    d = F.col("distance")
    return hits.where(d.isNull() | F.isnan(d) | (d <= F.lit(radius_m)))


def keep_nearest_hit(hits: DataFrame) -> DataFrame:
    """One hit per business id: the nearest; null and NaN after every number, then the
    lowest response id and position.

    ``min_by`` over an ordering struct aggregates partially in each task, so a
    business found by very many searches is reduced before the shuffle.
    """
    d = F.col("distance")
    missing = d.isNull() | F.isnan(d)
    order = F.struct(missing.alias("m"), F.when(missing, F.lit(0.0)).otherwise(d).alias("d"),
                     F.col("response_id").alias("r"), F.col("position").alias("p"))
    cols = [c for c in hits.columns if c != "id"]
    best = hits.groupBy("id").agg(F.min_by(F.struct(*cols), order).alias("h"))
    return best.select("id", *[F.col(f"h.{c}").alias(c) for c in cols])


def flatten_coordinates(hits: DataFrame) -> DataFrame:
    """Keep hits whose latitude and longitude are both present (NaN counts as present)."""
    return hits.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def prepare_business_table(hits: DataFrame, radius_m: float = SEARCH_RADIUS_M, dedupe: bool = True) -> DataFrame:
    """Hits -> business table: drop far hits, keep each business once, drop hits without a position.

    ``dedupe=False`` keeps every hit, which counts a business found from
    several search points several times.
    """
    kept = filter_hit_distance(hits, radius_m)
    if dedupe:
        kept = keep_nearest_hit(kept)
    kept = flatten_coordinates(kept)
    return kept.select(F.col("id").alias("business_id"), "review_count", "rating", "latitude", "longitude")
