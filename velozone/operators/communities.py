"""Groups of nodes that exchange most of their traffic among themselves.

Nodes move to the group that raises the modularity most.  All nodes look for
their best move side by side; a round first tries half of all moves at once and,
where that gains nothing, those moves that share no group with a better one.
When no node gains by moving, whole groups move as if they were nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velozone.session import new_run_dir

LEAST_GAIN = 5e-10  # smaller gains are rounding, not structure


def _stored(df: DataFrame) -> DataFrame:
    """``df`` written to shared storage: unlike a checkpoint, a file brings none of the plan's conditions along,
    which would multiply from round to round."""
    path = new_run_dir(df.sparkSession, "communities")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _meet(left: DataFrame, right: DataFrame, on: str, how: str = "inner") -> DataFrame:
    """``left`` joined with ``right`` by sorting both: a side that is small enough to be broadcast would pass
    through the driver, and in every round again."""
    return left.join(right.hint("merge"), on, how)


def _moves(links: DataFrame, state: DataFrame, m: float) -> DataFrame:
    """Each node with the group it would gain most by joining (null: one of its own) and that gain.

    ``worth`` is what a node adds to the modularity by being in a group.
    """
    totals = state.groupBy("grp").agg(F.sum("k").alias("total"))
    near = _meet(links, state.select(F.col("node").alias("other"), "grp"), "other").select("node", "grp", "w")
    options = near.unionByName(state.select("node", "grp", F.lit(0).cast("long").alias("w"))) \
        .groupBy("node", "grp").agg(F.sum("w").alias("w"))
    options = _meet(_meet(options, totals, "grp"), state.select("node", "k", F.col("grp").alias("own")), "node")
    rest = F.col("total") - F.when(F.col("grp") == F.col("own"), F.col("k")).otherwise(0)
    options = options.withColumn("worth", F.col("w") / m - F.col("k") * rest / (2.0 * m * m))
    best = options.groupBy("node").agg(
        F.first("k").alias("k"), F.first("own").alias("grp"), F.max(F.struct("worth", "grp")).alias("best"),
        F.max(F.when(F.col("grp") == F.col("own"), F.col("worth"))).alias("stay"))
    return best.select("node", "k", "grp", "stay", F.when(F.col("best.worth") >= 0, F.col("best.grp")).alias("target"),
                       (F.greatest("best.worth", F.lit(0.0)) - F.col("stay")).alias("gain"))


def _apart(wanted: DataFrame) -> DataFrame:
    """Moves that are the best of all moves out of or into either of their groups."""
    rank = F.struct("gain", "node")
    ends = wanted.select("node", F.explode(F.array_compact(F.array("grp", "target"))).alias("end"), rank.alias("rank"))
    top = ends.groupBy("end").agg(F.max("rank").alias("top"))
    beaten = _meet(ends, top, "end").where(F.col("rank") < F.col("top")).select("node").distinct()
    return _meet(wanted, beaten, "node", "left_anti")


def _settle(links: DataFrame, state: DataFrame, m: float, level: str, idle: float = 1.0) -> tuple[DataFrame, bool]:
    """Move nodes until at least the share ``idle`` of them gains by no move; returns the grouping and whether any moved."""
    kept, kept_score, bold, turn = None, None, False, 0
    while True:
        moves = _stored(_moves(links, state, m))
        wants = F.col("gain") > LEAST_GAIN
        score, left, n = moves.agg(F.sum("stay"), F.count(F.when(wants, 1)), F.count(F.lit(1))).first()
        if bold and score <= kept_score + LEAST_GAIN:
            moves, bold = kept, False  # the moves spoiled each other
        else:
            kept, kept_score, bold = moves, score, True
            if left <= (1 - idle) * n:
                return moves.select("node", "k", "grp"), turn > 0
        turn += 1
        wanted = moves.where(wants)
        going = wanted.where(F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(2)) == 0) if bold else _apart(wanted)
        own = F.concat(F.lit(f"{level}.{turn}."), F.col("node").cast("string"))
        going = going.select("node", F.coalesce("target", own).alias("new"))
        state = _meet(moves, going, "node", "left").select("node", "k", F.coalesce("new", "grp").alias("grp"))


def communities(links: DataFrame) -> DataFrame:
    """Split a weighted graph into groups of high modularity that no single move improves.

    ``links``: ``a, b, weight`` (whole numbers above zero), each pair in any
    direction and number of rows; loops are left out.  Output per node with a
    link: ``node``, ``community`` (its group's least node), ``size`` of the
    group, and ``inner_share``, the share of its weight that stays in the group.
    """
    both = links.where(F.col("a") != F.col("b")).select(F.explode(F.array(
        F.struct(F.col("a").alias("node"), F.col("b").alias("other"), F.col("weight").alias("w")),
        F.struct(F.col("b").alias("node"), F.col("a").alias("other"), F.col("weight").alias("w")))).alias("s")).select("s.*")
    both = _stored(both.groupBy("node", "other").agg(F.sum("w").cast("long").alias("w")))
    nodes = both.groupBy("node").agg(F.sum("w").alias("k"))
    m = (both.agg(F.sum("w")).first()[0] or 0) / 2.0
    state, level = nodes.select("node", "k", F.col("node").cast("string").alias("grp")), 0
    while m:
        level += 1
        state, _ = _settle(both, state, m, f"n{level}", 0.95)
        there = state.select(F.col("node").alias("other"), F.col("grp").alias("to"))
        between = _stored(_meet(_meet(both, state.select("node", "grp"), "node"), there, "other") \
            .where(F.col("grp") != F.col("to")).groupBy(F.col("grp").alias("node"), F.col("to").alias("other")) \
            .agg(F.sum("w").alias("w")))
        whole = state.groupBy(F.col("grp").alias("node")).agg(F.sum("k").alias("k")).withColumn("grp", F.col("node"))
        merged, moved = _settle(between, whole, m, f"g{level}", 0.95)
        if not moved:
            break
        state = _meet(state, merged.select(F.col("node").alias("grp"), F.col("grp").alias("new")), "grp") \
            .select("node", "k", F.col("new").alias("grp"))
    state = _settle(both, state, m, "end")[0] if m else state
    names = state.groupBy("grp").agg(F.min("node").alias("community"), F.count(F.lit(1)).alias("size"))
    named = _stored(_meet(state, names, "grp").select("node", "k", "community", "size"))
    theirs = named.select(F.col("node").alias("other"), F.col("community").alias("theirs"))
    inner = _meet(_meet(both, named.select("node", "community"), "node"), theirs, "other") \
        .where(F.col("community") == F.col("theirs")).groupBy("node").agg(F.sum("w").alias("inner"))
    return _meet(named, inner, "node", "left").select(
        "node", "community", "size", (F.coalesce("inner", F.lit(0)) / F.col("k")).alias("inner_share"))
