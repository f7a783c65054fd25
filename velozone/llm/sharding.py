"""Shards of nearly equal bytes by a k-d tree over document metadata.

A node that holds several shards is split along the dimension in which its
documents are spread widest, at the point that parts its bytes in proportion
to the shards on either side.  The points are weighted medians found from
counts over the whole table, so only a few sums per node reach the driver.
The finished tree is one conditional expression; documents are not joined.
"""

from __future__ import annotations

from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velozone.session import ensure_checkpoint_dir

_VALUE_BITS, _TIE_BITS = 30, 32
_BINS = 4096


class Node(NamedTuple):
    """A leaf that stands for ``shards`` shards, or a split with both sides."""

    shards: int
    first: int                       # number of its first shard
    dimension: str | None = None
    threshold: int | None = None
    below: "Node | None" = None
    above: "Node | None" = None

    def shard(self) -> Column:
        if self.dimension is None:
            return F.lit(self.first)
        return F.when(F.col(self.dimension) < self.threshold, self.below.shard()).otherwise(self.above.shard())


def coordinates(docs: DataFrame, dimensions: list[str], tie: Column) -> DataFrame:
    """Every dimension as a long ``d0, d1, ...``: its place between the least and greatest value, then ``tie``.

    Numbers keep their order; other values are placed by hash, so equal ones
    stay together.  Null is the lowest.  The tie parts equal values.
    """
    numeric = {f.name for f in docs.schema if f.dataType.typeName() in ("byte", "short", "integer", "long", "float", "double")}
    bounds = docs.agg(F.count("*"), *[f(d).cast("double") for d in dimensions if d in numeric for f in (F.min, F.max)]).first()[1:]
    ends = dict(zip([d for d in dimensions if d in numeric], zip(bounds[::2], bounds[1::2])))
    top = (1 << _VALUE_BITS) - 1
    out = docs
    for i, name in enumerate(dimensions):
        if name in numeric:
            low, high = ends[name]
            value = (F.col(name) - F.lit(low)) / F.lit((high - low) or 1.0) * top if low is not None else F.lit(0)
        else:
            value = F.pmod(F.xxhash64(name), F.lit(top))
        value = F.when(F.col(name).isNotNull(), value.cast("long"))
        out = out.withColumn(f"d{i}", F.shiftleft(F.coalesce(value, F.lit(0).cast("long")), _TIE_BITS).bitwiseOR(tie))
    return out


def _splits(points: DataFrame, nodes: dict[int, Node], dimensions: list[str], tolerance: float) -> dict[int, tuple[str, int]]:
    """Dimension and threshold for each open node, numbered as in the column ``node``."""
    spread = points.groupBy("node").agg(F.sum("size").alias("size"), *[f(d).alias(f"{n}_{d}") for d in dimensions
                                                                       for n, f in (("min", F.min), ("max", F.max))]).collect()
    search = {}
    for r in spread:
        widest = max(dimensions, key=lambda d: (r[f"max_{d}"] >> _TIE_BITS) - (r[f"min_{d}"] >> _TIE_BITS))
        node = nodes[r["node"]]
        search[r["node"]] = [widest, r[f"min_{widest}"], r[f"max_{widest}"] + 1, r["size"] * (node.shards // 2) / node.shards]
    found = {n: (dimensions[0], 0) for n in nodes if n not in search}  # no documents
    while search:  # each pass looks into the one bin of the node in which the wanted weight is reached
        place = F.lit(None).cast("long")
        for n, (d, low, high, _) in search.items():
            step = -(-(high - low) // _BINS)
            inside = (F.col("node") == n) & (F.col(d) >= low) & (F.col(d) < high)
            place = F.when(inside, F.expr(f"({d} - {low}L) div {step}L")).otherwise(place)
        sums = points.select("node", place.alias("bin"), "size").where("bin IS NOT NULL").groupBy("node", "bin") \
            .agg(F.sum("size").alias("size")).collect()
        for n in list(search):
            d, low, high, want = search[n]
            step = -(-(high - low) // _BINS)
            before = 0
            for b, size in sorted((r["bin"], r["size"]) for r in sums if r["node"] == n):
                if before + size >= want:
                    break
                before += size
            if size <= tolerance or step == 1:
                found[n] = (d, low + step * (b if want - before < before + size - want else b + 1))
                del search[n]
            else:
                search[n] = [d, low + step * b, min(high, low + step * (b + 1)), want - before]
    return found


def kd_tree(points: DataFrame, dimensions: list[str], shards: int) -> Node:
    """Split ``points`` (the dimensions as longs, and ``size``) until every leaf is one of ``shards`` shards."""
    total = points.agg(F.sum("size")).first()[0] or 0

    def grow(level: list[Node]) -> dict[Node, Node]:
        wide = {n.first: n for n in level if n.shards > 1}
        if not wide:
            return {}
        open_points = points.withColumn("node", tree_of(root).shard()).where(F.col("node").isin(list(wide))).checkpoint()
        found = _splits(open_points, wide, dimensions, total / shards / 250)
        out = {}
        for n in wide.values():
            half = n.shards // 2
            out[n] = Node(n.shards, n.first, *found[n.first], Node(half, n.first), Node(n.shards - half, n.first + half))
        return out

    root, made = Node(shards, 0), {}

    def tree_of(node: Node) -> Node:
        node = made.get(node, node)
        return node if node.dimension is None else node._replace(below=tree_of(node.below), above=tree_of(node.above))

    level = [root]
    while new := grow(level):
        made.update(new)
        level = [side for n in new.values() for side in (n.below, n.above)]
    return tree_of(root)


def shard_documents(docs: DataFrame, dimensions: list[str], shards: int | None = None, target_bytes: int = 1 << 30,
                    id_col: str = "doc_id", text_col: str = "text", slot_rows: int = 100_000) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` of every document.

    ``size``: UTF-8 bytes of the text and eight for the id.  ``shards``: how
    many; if not given, as many as ``target_bytes`` asks for.  ``slot`` numbers
    a shard's documents from 0 without gaps.  A null text counts as empty; null
    metadata sorts lowest.  Documents with equal metadata and text lie side by
    side, so a group of copies is cut only where a shard ends.  Rows that
    repeat both id and text stay together.  No rows give no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    slim = docs.select(F.col(id_col).cast("long").alias("doc_id"), (F.octet_length(text) + 8).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"), *[F.col(d).alias(f"m{i}") for i, d in enumerate(dimensions)]).checkpoint()
    total, rows = slim.agg(F.sum("size"), F.count("*")).first()
    shards = shards or max(1, ceil((total or 0) / target_bytes))
    tie = F.shiftleft(F.col("text_crc32").bitwiseAND(0xFFFF), 16).bitwiseOR(F.xxhash64("doc_id", "text_crc32").bitwiseAND(0xFFFF))
    names = [f"d{i}" for i in range(len(dimensions))]
    points = coordinates(slim, [f"m{i}" for i in range(len(dimensions))], tie)
    placed = points.withColumn("shard", kd_tree(points, names, shards).shard()).withColumn(
        "part", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(max(1, ceil(rows / shards / slot_rows)))))
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("shard", "part").count().select(
        "shard", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("offset"))
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32"))
    return placed.withColumn("within", within).join(offsets, ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("within") - 1).cast("long").alias("slot"))
