"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import ensure_checkpoint_dir


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Return ``node`` and ``component``, its smallest reachable node, for every node with a link.

    Alternates two steps over (child, parent) rows until they stop changing:
    every node hands its larger neighbours to its smallest one, then does the
    same with its smaller neighbours. The longest path shrinks by a factor each
    round, and no step gathers the neighbours of a node. Each round is written
    to the checkpoint folder. Null ends and self-links are ignored; no links
    give no rows.
    """
    ensure_checkpoint_dir(links.sparkSession)
    tree = _directed(links.select(F.col(a).alias("child"), F.col(b).alias("parent"))).checkpoint()
    seen = None
    while True:
        tree = _small_star(_large_star(tree)).checkpoint()
        now = tree.agg(F.count("*"), F.bit_xor(F.xxhash64("child", "parent"))).first()
        if now == seen:
            return tree.select(F.col("child").alias("node"), F.col("parent").alias("component")).union(
                tree.select("parent", "parent").distinct()
            )
        seen = now


def _directed(pairs: DataFrame) -> DataFrame:
    return pairs.where("child <> parent").select(
        F.greatest("child", "parent").alias("child"), F.least("child", "parent").alias("parent")
    ).distinct()


def _large_star(tree: DataFrame) -> DataFrame:
    both = tree.select(F.col("child").alias("node"), F.col("parent").alias("other")).union(tree.select("parent", "child"))
    lowest = both.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("low"))
    return both.where("other > node").join(lowest, "node").select(F.col("other").alias("child"), F.col("low").alias("parent")).distinct()


def _small_star(tree: DataFrame) -> DataFrame:
    lowest = tree.groupBy("child").agg(F.min("parent").alias("low"))
    handed = tree.join(lowest, "child").where("parent <> low").select(F.col("parent").alias("child"), F.col("low").alias("parent"))
    return handed.union(lowest.select("child", F.col("low").alias("parent"))).distinct()
