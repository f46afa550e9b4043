"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.session import ensure_checkpoint_dir


def _to_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link every node's neighbours to the smallest among them and the node.

    ``larger_only`` moves only neighbours larger than the node and looks at
    all its neighbours; otherwise a node's smaller neighbours move.
    """
    if larger_only:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        both = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    lowest = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    linked = both.join(lowest, "a")
    if larger_only:
        moved = linked.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = linked.select("b", "low").union(linked.select("a", "low")).toDF("a", "b")
    return moved.where("a <> b").distinct()


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges(a, b)``: the smallest node it
    can reach. Nodes are integers; loops and repeated edges do no harm.

    Alternates two contractions until the edges form one star per component,
    which takes about log(n) passes. Each pass is written with a reliable
    checkpoint. Minima are taken before rows move, so a hub costs its smallest
    neighbour only; joins on a hub are split by adaptive execution.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    now = edges.select("a", "b").where("a <> b").distinct().checkpoint()
    state = None
    while True:
        now = _to_smallest(_to_smallest(now, True), False).checkpoint()
        after = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == state:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = after
