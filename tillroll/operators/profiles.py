"""Column profiles over long tables of (column_name, value).

Several numeric columns are profiled in one pass by first unpivoting them to
long form; every statistic is then a grouped aggregate by column name. Exact
quantiles come from ``operators.quantiles`` (no single-buffer percentile).
The per-column tables have one row per profiled column and are broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.binning import equal_width_bin
from tillroll.functions.numeric import round_half_even
from tillroll.operators.quantiles import exact_quantiles, quantile_column_name


def long_values(df: DataFrame, columns: Mapping[str, Column], keep: Mapping[str, Column] | None = None) -> DataFrame:
    """Unpivot to (column_name, value double) rows, dropping nulls.

    ``columns`` maps an output name to its value expression; ``keep`` maps a
    name to a predicate on that value that a row must pass to be kept.
    """
    keep = keep or {}
    structs = []
    for name, expr in columns.items():
        value = expr.cast("double")
        if name in keep:
            value = F.when(keep[name], value)
        structs.append(F.struct(F.lit(name).alias("column_name"), value.alias("value")))
    return df.select(F.inline(F.array(*structs))).where(F.col("value").isNotNull())


def describe(long: DataFrame, digits: int = 2) -> DataFrame:
    """count, mean, sample std, min, quartiles and max per column, rounded."""
    probs = [0.25, 0.5, 0.75]
    basic = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    quarts = exact_quantiles(long, "value", probs, group_by=["column_name"]).drop("n")
    joined = basic.join(F.broadcast(quarts), "column_name", "left")
    return joined.select(
        "column_name",
        F.col("count").cast("long").alias("count"),
        round_half_even("mean", digits).alias("mean"),
        round_half_even(F.when(F.col("count") >= 2, F.col("std")), digits).alias("std"),
        round_half_even("min", digits).alias("min"),
        round_half_even(quantile_column_name(0.25), digits).alias("p25"),
        round_half_even(quantile_column_name(0.5), digits).alias("p50"),
        round_half_even(quantile_column_name(0.75), digits).alias("p75"),
        round_half_even("max", digits).alias("max"),
    )


def histograms(long: DataFrame, bins: int) -> DataFrame:
    """Equal-width histogram per column with every bin listed, plus mean and median.

    Bins span the column's min to max (min - 0.5 to max + 0.5 when they are
    equal); the last bin also holds the max.
    """
    stats = long.groupBy("column_name").agg(
        F.min("value").alias("_min"), F.max("value").alias("_max"), F.avg("value").alias("mean")
    )
    medians = exact_quantiles(long, "value", [0.5], group_by=["column_name"]).select(
        "column_name", F.col(quantile_column_name(0.5)).alias("median")
    )
    same = F.col("_min") == F.col("_max")
    stats = stats.join(F.broadcast(medians), "column_name").select(
        "column_name",
        "mean",
        "median",
        F.when(same, F.col("_min") - F.lit(0.5)).otherwise(F.col("_min")).alias("_lo"),
        F.when(same, F.col("_max") + F.lit(0.5)).otherwise(F.col("_max")).alias("_hi"),
    )
    binned = long.join(F.broadcast(stats.select("column_name", "_lo", "_hi")), "column_name").select(
        "column_name", equal_width_bin(F.col("value"), F.col("_lo"), F.col("_hi"), bins).alias("bin")
    )
    counts = binned.groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("count"))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    grid = stats.select("*", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return grid.join(counts, ["column_name", "bin"], "left").select(
        "column_name",
        F.col("bin").cast("int").alias("bin"),
        (F.col("_lo") + F.col("bin").cast("double") * width).alias("lo"),
        (F.col("_lo") + (F.col("bin") + F.lit(1)).cast("double") * width).alias("hi"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        "mean",
        "median",
    )


def box_stats(long: DataFrame, group_by: list[str]) -> DataFrame:
    """Quartiles, whiskers within 1.5 IQR, and outlier counts per group and column."""
    keys = [*group_by, "column_name"]
    q = exact_quantiles(long, "value", [0.25, 0.5, 0.75], group_by=keys).select(
        *keys,
        "n",
        F.col(quantile_column_name(0.25)).alias("q1"),
        F.col(quantile_column_name(0.5)).alias("median"),
        F.col(quantile_column_name(0.75)).alias("q3"),
    )
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    low_fence = F.col("q1") - F.lit(1.5) * F.col("iqr")
    high_fence = F.col("q3") + F.lit(1.5) * F.col("iqr")
    joined = long.join(F.broadcast(q), keys)
    whiskers = joined.groupBy(*keys).agg(
        F.min(F.when(F.col("value") >= low_fence, F.col("value"))).alias("lower_whisker"),
        F.max(F.when(F.col("value") <= high_fence, F.col("value"))).alias("upper_whisker"),
    )
    with_w = joined.join(F.broadcast(whiskers), keys)
    outliers = with_w.groupBy(*keys).agg(
        F.count_if((F.col("value") < F.col("lower_whisker")) | (F.col("value") > F.col("upper_whisker"))).alias(
            "outliers"
        )
    )
    return q.join(whiskers, keys).join(outliers, keys).select(
        *keys,
        F.col("n").cast("long").alias("n"),
        "q1",
        "median",
        "q3",
        "lower_whisker",
        "upper_whisker",
        F.col("outliers").cast("long").alias("outliers"),
    )


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of ``columns`` (one aggregation pass).

    Null when either column has zero variance; the diagonal is exactly 1 where
    defined. Rows with a null in either column of a pair are left out of it.
    """
    aggs = []
    for i, a in enumerate(columns):
        for b in columns[i:]:
            x, y = F.col(a).cast("double"), F.col(b).cast("double")
            both = x.isNotNull() & y.isNotNull()
            aggs.append(F.covar_pop(F.when(both, x), F.when(both, y)).alias(f"cov_{a}__{b}"))
            aggs.append(F.var_pop(F.when(both, x)).alias(f"vx_{a}__{b}"))
            aggs.append(F.var_pop(F.when(both, y)).alias(f"vy_{a}__{b}"))
    moments = df.agg(*aggs)

    def corr(a: str, b: str) -> Column:
        if columns.index(a) > columns.index(b):
            a, b = b, a
        cov, vx, vy = F.col(f"cov_{a}__{b}"), F.col(f"vx_{a}__{b}"), F.col(f"vy_{a}__{b}")
        defined = (vx > 0) & (vy > 0)
        value = F.lit(1.0) if a == b else cov / F.sqrt(vx * vy)
        return F.when(defined, value)

    cells = [
        F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), corr(a, b).cast("double").alias("corr"))
        for a in columns
        for b in columns
    ]
    return moments.select(F.inline(F.array(*cells)))
