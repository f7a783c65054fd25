"""One-pass approximations: distinct counts, quantiles and heavy hitters.

Each runs as a single aggregation with sketches that merge partially per
task (HyperLogLog++ for distinct counts, Greenwald-Khanna summaries for
quantiles), so no group is gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def approx_grid_cells(snapped_ends: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated number of occupied grid points per month (relative standard deviation ``rsd``).

    ``snapped_ends``: ``month, longitude, latitude`` of in-box trip ends after
    snapping.  Repeated rows cannot change a distinct count, so raw ends go
    straight into per-task HyperLogLog sketches; only sketches are shuffled.
    """
    return snapped_ends.groupBy("month").agg(
        F.approx_count_distinct(F.struct("longitude", "latitude"), rsd).cast("long").alias("cells"))


def approx_quantiles(df: DataFrame, key: str, value: str, probs: dict[str, float],
                     accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of ``value`` per ``key``; each is a value of the data within ``1/accuracy`` in rank."""
    q = F.percentile_approx(value, list(probs.values()), accuracy)
    out = df.groupBy(key).agg(q.alias("_q"))
    return out.select(key, *[F.col("_q")[i].alias(name) for i, name in enumerate(probs)])


def approx_pickup_heavy_hitters(pickup_zones: DataFrame, share: float = 0.01) -> DataFrame:
    """Zones that take more than ``share`` of all pickups, in one pass over the trips.

    Counts are aggregated per zone with map-side combining; the total comes
    from a window over the aggregated rows (one per zone id), not from a
    second scan of the trips.
    """
    counts = pickup_zones.groupBy("zone_id").agg(F.count(F.lit(1)).alias("pickups"))
    total = F.sum("pickups").over(Window.partitionBy())
    return counts.withColumn("_n", total).where(F.col("pickups") > F.col("_n") * share).select("zone_id", "pickups")
