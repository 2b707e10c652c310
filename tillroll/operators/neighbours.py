"""Exact k nearest neighbours over a tree of boxes.

Equal vectors are searched once. The distinct vectors are cut into boxes, each
split at quantiles of its widest coordinate until it is small. A vector's
neighbours in its own box bound how far its nearest ones can be, and from the
top of the tree it only enters boxes within that bound. How many vectors it is
compared with therefore depends on the box size, hardly on their number.

Every level of the tree is a grouped aggregate and a join on box numbers, with
its rows written to the checkpoint folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import ensure_checkpoint_dir

# Parts that a box is split into.
FANOUT = 4
# Box tables of more rows are not broadcast.
BROADCAST_ROWS = 100_000


def _total(dims: int, term) -> Column:
    return reduce(Column.__add__, [term(i) * term(i) for i in range(dims)], F.lit(0.0))


def box_tree(vectors: DataFrame, dims: int, leaf: int) -> tuple[list[tuple[DataFrame, bool]], DataFrame]:
    """Boxes of every level, each with whether it is small, and the vectors with their final ``box``.

    ``reach`` is a squared distance within which a vector has more than
    ``leaf`` others; it is infinite if there are not so many.
    """
    rows = vectors.withColumn("box", F.lit(1).cast("long")).withColumn("reach", F.lit(float("inf")))
    levels, leaves = [], []
    while True:
        each = lambda f: F.array(*[f(F.col("at")[i]) for i in range(dims)])
        quantiles = [F.lit(q / FANOUT) for q in range(1, FANOUT)]
        boxes = rows.groupBy("box").agg(
            F.count("*").alias("size"), each(F.min).alias("low"), each(F.max).alias("high"),
            each(lambda c: F.percentile_approx(c, F.array(*quantiles), F.lit(1000))).alias("cuts"),
        ).checkpoint()
        few = boxes.count() <= BROADCAST_ROWS
        levels.append((boxes.select("box", (F.col("size") > leaf).alias("split"), "low", "high"), few))
        placed = rows.join(F.broadcast(boxes) if few else boxes, "box")
        leaves.append(placed.where(F.col("size") <= leaf).select(*rows.columns))
        widths = F.array(*[F.struct((F.col("high")[i] - F.col("low")[i]).alias("width"), F.lit(i).alias("axis")) for i in range(dims)])
        split = placed.where(F.col("size") > leaf).withColumn("axis", F.array_max(widths)["axis"])
        value, top, cuts = (F.get(c, F.col("axis")) for c in ("at", "high", "cuts"))
        above = reduce(Column.__add__, [(value > cuts[q]).cast("int") for q in range(FANOUT - 1)])
        # Where most values equal the largest one, those form a part of their own.
        part = F.when(cuts[0] < top, above).otherwise((value == top).cast("int"))
        corner = _total(dims, lambda i: F.greatest(F.col("at")[i] - F.col("low")[i], F.col("high")[i] - F.col("at")[i]))
        rows = split.select(*vectors.columns, (F.col("box") * FANOUT + part).alias("box"), corner.alias("reach")).checkpoint()
        if rows.isEmpty():
            return levels, reduce(DataFrame.union, leaves).checkpoint()


def visited_boxes(sought: DataFrame, placed: DataFrame, levels: list[tuple[DataFrame, bool]], dims: int, k: int) -> DataFrame:
    """Every small box that may hold one of the k + 1 nearest vectors of each sought one: ``vector``, ``at``, ``box``."""
    squared = _total(dims, lambda i: F.col("at")[i] - F.col("there")[i])
    at_home = (
        sought.join(placed.select("box", F.col("at").alias("there")), "box")
        .groupBy("vector", "at", "reach").agg(F.array_sort(F.collect_list(squared)).alias("near"))
    )
    bound = F.least("reach", F.coalesce(F.get("near", F.lit(k)), F.lit(float("inf"))))
    front = at_home.select("vector", "at", bound.alias("bound"), F.lit(1).cast("long").alias("box")).checkpoint()
    outside = _total(dims, lambda i: F.greatest(F.col("low")[i] - F.col("at")[i], F.col("at")[i] - F.col("high")[i], F.lit(0.0)))
    visits = []
    for boxes, few in levels:
        entered = front.join(F.broadcast(boxes) if few else boxes, "box").where(outside <= F.col("bound")).checkpoint()
        visits.append(entered.where("not split").select("vector", "at", "box"))
        parts = F.explode(F.array(*[F.col("box") * FANOUT + p for p in range(FANOUT)]))
        front = entered.where("split").select("vector", "at", "bound", parts.alias("box"))
    return reduce(DataFrame.union, visits)


def k_nearest(points: DataFrame, key: str, features: str, k: int = 5, seekers: DataFrame | None = None, leaf: int = 32) -> DataFrame:
    """The k nearest other rows of each row: ``key``, ``rank`` from 1, ``neighbour`` and ``distance``.

    ``features`` is an array<double> column of one length without nulls, and
    ``key`` is unique. Ties go to the lower key; rows with fewer than k others
    get all of them. With ``seekers``, a table of keys, only those rows are
    searched for.
    """
    ensure_checkpoint_dir(points.sparkSession)
    given = points.select(F.col(key).alias("id"), F.col(features).alias("at"))
    # A row and its k nearest are among the k + 1 lowest keys of each vector.
    copies = Window.partitionBy("at").orderBy("id")
    lowest = given.withColumn("nth", F.row_number().over(copies)).where(F.col("nth") <= k + 1)
    vectors = lowest.groupBy("at").agg(F.array_sort(F.collect_list("id")).alias("ids")).withColumn("vector", F.col("ids")[0]).checkpoint()
    first = vectors.first()
    dims = len(first["at"]) if first else 1
    levels, placed = box_tree(vectors, dims, max(leaf, k + 1))

    asking = given if seekers is None else given.join(seekers.select(F.col(key).alias("id")), "id", "left_semi")
    sought = placed.join(asking.select("at").distinct(), "at", "left_semi").select("vector", "at", "box", "reach")
    others = placed.select("box", F.col("at").alias("there"), "ids")
    squared = _total(dims, lambda i: F.col("at")[i] - F.col("there")[i])
    compared = visited_boxes(sought, placed, levels, dims, k).join(others, "box").select("vector", squared.alias("squared"), F.explode("ids").alias("neighbour"))
    nearest = Window.partitionBy("vector").orderBy("squared", "neighbour")
    best = compared.withColumn("nth", F.row_number().over(nearest)).where(F.col("nth") <= k + 1)
    lists = best.groupBy("vector").agg(F.array_sort(F.collect_list(F.struct("squared", "neighbour"))).alias("near"))
    own = F.slice(F.filter("near", lambda n: n["neighbour"] != F.col("id")), 1, k)
    found = asking.join(vectors.select("at", "vector"), "at").join(lists, "vector").select("id", own.alias("own"))
    return found.select("id", F.posexplode("own").alias("nth", "one")).select(
        F.col("id").alias(key), (F.col("nth") + 1).alias("rank"), F.col("one.neighbour").alias("neighbour"), F.sqrt("one.squared").alias("distance")
    )
