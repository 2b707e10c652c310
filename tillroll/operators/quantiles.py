"""Exact, linearly interpolated quantiles that scale with distinct values.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer, which is fine for small domains (days, hours, scores) but
not for money or per-customer figures at scale; ``percentile_approx`` moves
results. Here values are first counted per distinct value (a partial
aggregation, so heavy repeats collapse on the map side), the counts get running
totals through range-partitioned slices, and the two order statistics around
each quantile position are picked out and interpolated.

The quantile at probability p over n sorted values v[0..n-1] is
``v[lo] + (pos - lo) * (v[hi] - v[lo])`` with ``pos = (n - 1) * p``,
``lo = floor(pos)`` and ``hi = ceil(pos)``: NumPy's and pandas' default.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.ordering import with_running_totals


def _name(p: float) -> str:
    return "q_" + f"{p:.6f}".rstrip("0").rstrip(".").replace(".", "_")


def quantile_column_name(p: float) -> str:
    """Name of the output column that holds the quantile at probability p."""
    return _name(p)


def exact_quantiles(
    df: DataFrame,
    value: Column | str,
    probs: Sequence[float],
    group_by: Sequence[str] = (),
    few_groups: bool = True,
) -> DataFrame:
    """One row per group with the exact quantiles of ``value`` at ``probs``.

    Nulls are ignored. Output columns: the group columns, ``n`` (non-null
    count), and one double column per probability (see ``quantile_column_name``).
    Groups with no non-null value are absent. ``few_groups`` broadcasts the
    per-group table; pass False when groups grow with the data.
    """
    v = F.col(value) if isinstance(value, str) else value
    keys = list(group_by)
    counts = (
        df.select(*keys, v.cast("double").alias("_v"))
        .where(F.col("_v").isNotNull())
        .groupBy(*keys, "_v")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    # Running counts in (group, value) order. The start of each group is the
    # smallest exclusive running count in it; subtracting it gives positions
    # within the group. The per-group table has one row per group.
    ranked = with_running_totals(counts, [*keys, "_v"], {"_cum": F.col("_c")})
    ranked = ranked.withColumn("_start", F.col("_cum") - F.col("_c"))
    if keys:
        group_stats = ranked.groupBy(*keys).agg(F.min("_start").alias("_g0"), F.sum("_c").alias("n"))
        # One row per group; groups are report dimensions unless the caller says otherwise.
        ranked = ranked.join(F.broadcast(group_stats) if few_groups else group_stats, keys)
    else:
        total = ranked.agg(F.max("_cum")).scalar()
        ranked = ranked.withColumn("_g0", F.lit(0).cast("long")).withColumn("n", total)
    # Positions of this distinct value within its group: [first, last], 0-based.
    first = F.col("_start") - F.col("_g0")
    last = F.col("_cum") - F.col("_g0") - F.lit(1)
    aggs = []
    for p in probs:
        pos = (F.col("n") - F.lit(1)).cast("double") * F.lit(float(p))
        lo = F.floor(pos)
        hi = F.ceil(pos)
        aggs.append(F.max(F.when((first <= lo) & (lo <= last), F.col("_v"))).alias(f"_lo{_name(p)}"))
        aggs.append(F.max(F.when((first <= hi) & (hi <= last), F.col("_v"))).alias(f"_hi{_name(p)}"))
        aggs.append(F.max(pos - lo).alias(f"_fr{_name(p)}"))
    picked = ranked.groupBy(*keys, "n").agg(*aggs)
    out = [*keys, "n"]
    for p in probs:
        nm = _name(p)
        out.append(
            (F.col(f"_lo{nm}") + F.col(f"_fr{nm}") * (F.col(f"_hi{nm}") - F.col(f"_lo{nm}"))).alias(nm)
        )
    return picked.select(*out)
