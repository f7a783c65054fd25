"""Business inputs: saved search responses and the business directory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def scan_business_hits(search_responses: DataFrame) -> DataFrame:
    """One row per business hit of every successful response.

    Responses with an error, or with a null or empty ``businesses`` array,
    give no rows.  ``position`` is the 0-based index in the array; coordinates
    are unnested (null when the hit has none).  Nothing is de-duplicated.
    """
    ok = search_responses.where(F.col("error").isNull())
    hits = ok.select("response_id", F.posexplode("businesses").alias("position", "b"))
    return hits.select(
        "response_id", F.col("position").cast("int").alias("position"),
        F.col("b.id").alias("id"), F.col("b.name").alias("name"), F.col("b.distance").alias("distance"),
        F.col("b.rating").alias("rating"), F.col("b.review_count").alias("review_count"),
        F.col("b.coordinates.latitude").alias("latitude"), F.col("b.coordinates.longitude").alias("longitude"),
    )


def read_search_responses_json(spark, paths, schema) -> DataFrame:
    """Saved responses stored as JSON documents, read with a declared schema (no inference)."""
    return spark.read.schema(schema).option("mode", "PERMISSIVE").json(paths)


def latest_versions(directory: DataFrame, key: str = "business_id", version: str = "updated_at") -> DataFrame:
    """The row with the greatest ``version`` per ``key``.

    ``max_by`` aggregates partially in every task, so a key with many versions
    is reduced before the shuffle.  Rows equal in key and version are copies.
    """
    cols = [c for c in directory.columns if c != key]
    best = directory.groupBy(key).agg(F.max_by(F.struct(*cols), F.col(version)).alias("r"))
    return best.select(key, *[F.col(f"r.{c}").alias(c) for c in cols])


def venue_latest_versions(venue_directory: DataFrame) -> DataFrame:
    """Latest version of every directory business (categories are not carried)."""
    cols = ["business_id", "name", "latitude", "longitude", "rating", "review_count", "is_closed", "updated_at"]
    return latest_versions(venue_directory.select(*cols))
