"""Graph analytics over trip flows, as iterated DataFrame joins.

Iterations keep the small per-node state as a DataFrame and cut the plan's
lineage with reliable checkpoints in shared storage, so a lost executor
recomputes at most a few iterations and the plan never grows without bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velozone.session import ensure_checkpoint_dir


def _pagerank_step(rank: DataFrame, transitions: DataFrame, nodes: DataFrame, n: int, damping: float) -> DataFrame:
    """One PageRank step that reads the rank vector once.

    A dangling node keeps its rank on a row without destination; that row's
    sum is the mass spread evenly over all nodes.  Every node also sends a
    zero row to itself so nodes without in-links keep a row.  The spread is
    attached with a window over the per-node sums, one row per node.
    """
    sent = rank.withColumnRenamed("node", "src").join(transitions, "src", "left").select(
        "dst", F.when(F.col("dst").isNull(), F.col("rank")).otherwise(F.col("p") * F.col("rank")).alias("v"))
    sent = sent.unionByName(nodes.select(F.col("node").alias("dst"), F.lit(0.0).alias("v")))
    sums = sent.groupBy("dst").agg(F.sum("v").alias("s"))
    lost = F.coalesce(F.max(F.when(F.col("dst").isNull(), F.col("s"))).over(Window.partitionBy()), F.lit(0.0))
    return sums.withColumn("lost", lost).where(F.col("dst").isNotNull()).select(
        F.col("dst").alias("node"),
        (F.lit((1.0 - damping) / n) + F.lit(damping) * (F.col("s") + F.col("lost") / n)).alias("rank"))


def pagerank(edges: DataFrame, nodes: DataFrame, damping: float = 0.85, tol: float = 1e-11,
             max_iter: int = 500, check_every: int = 10) -> DataFrame:
    """PageRank of a weighted directed graph with teleport and dangling-node redistribution.

    ``edges``: ``src, dst, weight`` (self-loops allowed); ``nodes``: ``node``
    (the graph's node domain, e.g. all zone ids).
    ``rank(b) = (1 - d)/N + d * (sum_a rank(a) * w(a,b) / out(a) + sum_{out(a)=0} rank(a) / N)``.
    Iterates until the largest change of a score between two steps is below
    ``tol``, checked every ``check_every`` steps at a checkpoint.  Output:
    ``node, score``.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    n = nodes.count()
    out = edges.groupBy("src").agg(F.sum("weight").alias("out"))
    transitions = edges.join(out, "src").select("src", "dst", (F.col("weight") / F.col("out")).alias("p")) \
        .checkpoint()
    rank = nodes.select("node", F.lit(1.0 / n).alias("rank")).checkpoint()
    for i in range(1, max_iter + 1):
        nxt = _pagerank_step(rank, transitions, nodes, n, damping)
        if i % check_every == 0 or i == max_iter:
            nxt = nxt.checkpoint()
            after = _pagerank_step(nxt, transitions, nodes, n, damping).checkpoint()
            delta = after.withColumnRenamed("rank", "after").join(nxt, "node") \
                .agg(F.max(F.abs(F.col("after") - F.col("rank")))).first()[0]
            rank = after
            if delta is None or delta < tol:
                break
        else:
            rank = nxt
    else:
        raise RuntimeError(f"ranks still change after {max_iter} steps; raise max_iter")
    return rank.select("node", F.col("rank").alias("score"))


def connected_components(edges: DataFrame, nodes: DataFrame, max_iter: int = 100) -> DataFrame:
    """Label every node with the least node id of its connected component (undirected).

    In each round a node takes the least label around it and hands that to the
    node its old label names, so whole groups merge at once; then it adopts its
    label's label.  Long chains thus need few rounds (about ten for thousands
    of nodes).  Stops when no label changes.  Output: ``node, component``.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    und = edges.select(F.col("a").alias("src"), F.col("b").alias("dst")) \
        .unionByName(edges.select(F.col("b").alias("src"), F.col("a").alias("dst"))) \
        .where(F.col("src") != F.col("dst")).distinct().checkpoint()
    labels = nodes.select("node", F.col("node").alias("label")).checkpoint()
    for _ in range(max_iter):
        neighbour = und.join(labels.withColumnRenamed("node", "src"), "src") \
            .groupBy("dst").agg(F.min("label").alias("nl"))
        seen = labels.join(neighbour, labels["node"] == neighbour["dst"], "left") \
            .select("node", "label", F.least("label", F.coalesce("nl", "label")).alias("least"))
        prop = seen.select(F.explode(F.array("node", "label")).alias("node"), "least") \
            .groupBy("node").agg(F.min("least").alias("label"))
        jump = prop.join(prop.select(F.col("node").alias("label"), F.col("label").alias("ll")), "label", "left") \
            .select("node", F.least("label", F.coalesce("ll", "label")).alias("label")).checkpoint()
        changed = jump.join(labels.withColumnRenamed("label", "old"), "node") \
            .where(F.col("label") != F.col("old")).limit(1).count()
        labels = jump
        if changed == 0:
            break
    else:
        raise RuntimeError(f"labels still change after {max_iter} rounds; raise max_iter")
    return labels.select("node", F.col("label").alias("component"))
