"""The customer table: recency, frequency, monetary value, scores and segments.

Per customer: frequency is the number of distinct invoices, monetary the sum of
line amounts, and recency the whole days from the last purchase to a snapshot
time (by default the latest purchase plus one day). Recency is scored by its
value quantiles; frequency and monetary are scored by their ranks, ties broken
by customer id, as ``qcut`` of ranks does. Then come the composite score, the
rule segment, the churn flag and log features.

Scale: the per-customer aggregate is a partial aggregation, so the wholesale
account with a tenth of all lines is combined on the map side. A score changes at
four customers only: they are picked from range-partitioned slices of (value,
customer) pairs, and every other customer is compared with them. Recency is in
days, a small domain, so its quantiles use Spark's exact ``percentile``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.numeric import elapsed_days, floor_div
from tillroll.functions.segments import DEFAULT_SEGMENT_RULES, Rule, segment_column
from tillroll.operators.ordering import with_position
from tillroll.session import materialize

# Measures scored by rank, by the first letter of their score.
RANKED = {"f": "frequency", "m": "monetary"}

RFM_COLUMNS = [
    "customer_id",
    "frequency",
    "monetary",
    "recency",
    "r_score",
    "f_score",
    "m_score",
    "rfm_score",
    "segment",
    "churn",
    "log_recency",
    "log_frequency",
    "log_monetary",
]


def purchase_metrics(clean: DataFrame) -> DataFrame:
    """Per customer: distinct invoices, revenue, first and last purchase time."""
    return clean.groupBy("customer_id").agg(
        F.count_distinct("invoice_no").alias("frequency"),
        F.sum("total_amount").cast("decimal(38,3)").alias("monetary"),
        F.min("invoice_date").alias("first_purchase"),
        F.max("invoice_date").alias("last_purchase"),
    )


def wall_clock(time: dt.datetime | None) -> Column:
    """A constant time without zone. Passed as text: a time literal would go through the session's time zone."""
    return F.lit(time and time.isoformat(" ")).cast("timestamp_ntz")


def default_snapshot(metrics: DataFrame) -> Column:
    """Latest purchase over all customers plus one day, as a scalar subquery."""
    return metrics.agg(F.max("last_purchase") + F.expr("INTERVAL 1 DAY")).scalar()


def rfm_metrics(clean: DataFrame, snapshot: dt.datetime | Column | None = None) -> DataFrame:
    """Recency, frequency and monetary value per customer with a dated line.

    An explicit snapshot does not filter later purchases, so recency may be
    negative.
    """
    metrics = purchase_metrics(clean).where(F.col("customer_id").isNotNull() & F.col("last_purchase").isNotNull())
    if snapshot is None:
        snap = default_snapshot(metrics)
    elif isinstance(snapshot, Column):
        snap = snapshot
    else:
        snap = wall_clock(snapshot)
    return metrics.select(
        "customer_id",
        "last_purchase",
        elapsed_days(F.col("last_purchase"), snap).alias("recency"),
        "frequency",
        "monetary",
    )


def score_cuts(metrics: DataFrame, q: int = 5, within: Sequence[str] = ()) -> DataFrame:
    """Where the scores change: one row per group of ``within``, or a single row.

    ``r1`` to ``r<q-1>`` are the interpolated quantiles of recency. ``f<k>`` and
    ``m<k>`` are (value, customer_id) of the customer after whom the score is
    above k, in ascending order of frequency or monetary value. Only these two
    columns pass through the ordering, not the customers' full rows.
    """
    steps = range(1, q)
    narrow = metrics.select(
        *within,
        F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), _money(c).alias("value")) for m, c in RANKED.items()])),
        "customer_id",
    )
    placed = with_position(narrow, [*within, "measure", "value", "customer_id"], "position")
    # Customer i of n scores ceil((i - 1) q / (n - 1)), which exceeds k once i - 1 is over k (n - 1) / q.
    wanted = (
        placed.groupBy(*within, "measure")
        .agg(F.min("position").alias("first"), F.count(F.lit(1)).alias("n"))
        .select(F.col("first"), F.col("n"), F.explode(F.array(*[F.lit(k) for k in steps])).alias("k"))
        .select("k", (F.col("first") + floor_div(F.col("k") * (F.col("n") - 1), q)).alias("position"))
    )
    # A few rows per group.
    at_cuts = placed.join(F.broadcast(wanted), "position")
    ranks = at_cuts.groupBy(*within).agg(*[
        F.max(F.when((F.col("measure") == m) & (F.col("k") == k), F.struct("value", "customer_id"))).alias(f"{m}{k}")
        for m in RANKED for k in steps
    ])
    days = metrics.groupBy(*within).agg(F.percentile("recency", F.array(*[F.lit(k / q) for k in steps])).alias("days"))
    days = days.select(*within, *[F.element_at("days", k).alias(f"r{k}") for k in steps])
    return ranks.join(days, list(within)) if within else ranks.select("*", *[days.select(f"r{k}").scalar().alias(f"r{k}") for k in steps])


def _literal(value, kind: T.DataType) -> Column:
    """``value`` as a constant column; null when there is no customer to cut at."""
    if value is not None and isinstance(kind, T.StructType):
        return F.struct(*[F.lit(value[name]).alias(name) for name in kind.names])
    return F.lit(value).cast(kind)


def _money(column: str) -> Column:
    return F.col(column).cast("decimal(38,3)")


def add_scores(metrics: DataFrame, q: int = 5, within: Sequence[str] = ()) -> DataFrame:
    """Add r_score, f_score, m_score (1..q) and rfm_score = (r + f + m) / 3.

    Customers are scored among those with equal columns ``within``, of which
    there are few combinations (such as months). ``metrics`` is read several
    times, so pass a stored table.
    """
    cuts = score_cuts(metrics, q, within)
    if within:
        scored = metrics.join(F.broadcast(cuts), list(within))
        at = F.col
    else:
        row = cuts.first()
        types = {field.name: field.dataType for field in cuts.schema}
        scored = metrics
        at = lambda name: _literal(row[name], types[name])
    steps = range(1, q)

    def above(cut: Column, value: str) -> Column:
        after = (_money(value) > cut["value"]) | ((_money(value) == cut["value"]) & (F.col("customer_id") > cut["customer_id"]))
        return after.cast("int")

    scored = scored.withColumns(
        {"r_score": F.lit(q) - sum((at(f"r{k}") < F.col("recency")).cast("int") for k in steps)}
        | {f"{m}_score": F.lit(1) + sum(above(at(f"{m}{k}"), column) for k in steps) for m, column in RANKED.items()}
    )
    total = F.col("r_score") + F.col("f_score") + F.col("m_score")
    names = ["r_score", "f_score", "m_score", "rfm_score"]
    return scored.withColumn("rfm_score", total.cast("double") / F.lit(3.0)).select(*metrics.columns, *names)


def add_segments(df: DataFrame, rules: list[Rule] = DEFAULT_SEGMENT_RULES) -> DataFrame:
    """Add the rule segment of each customer from its three scores."""
    return df.withColumn("segment", segment_column(F.col("r_score"), F.col("f_score"), F.col("m_score"), rules))


def churn_flag(recency: Column, threshold: int = 90) -> Column:
    """1 when recency is above the threshold in days, else 0."""
    return (recency > F.lit(threshold)).cast("int")


def add_churn_label(df: DataFrame, threshold: int = 90) -> DataFrame:
    """Add churn = 1 when recency is above ``threshold`` days."""
    return df.withColumn("churn", churn_flag(F.col("recency"), threshold))


def add_log_features(df: DataFrame) -> DataFrame:
    """ln(1 + x) of recency, frequency and monetary value."""
    return (
        df.withColumn("log_recency", F.log1p(F.col("recency").cast("double")))
        .withColumn("log_frequency", F.log1p(F.col("frequency").cast("double")))
        .withColumn("log_monetary", F.log1p(F.col("monetary").cast("double")))
    )


def build_rfm_table(
    clean: DataFrame,
    snapshot: dt.datetime | None = None,
    churn_threshold: int = 90,
    q: int = 5,
    rules: list[Rule] = DEFAULT_SEGMENT_RULES,
) -> DataFrame:
    """Clean lines to the 13-column customer table."""
    # Written once: the ranks, the recency quantiles and every report on the
    # table read it, and would otherwise each clean and sum the lines again.
    metrics = materialize(purchase_metrics(clean).where("customer_id is not null and last_purchase is not null"))
    if snapshot is None:
        snapshot = metrics.agg(F.max("last_purchase")).first()[0]
        snapshot = snapshot and snapshot + dt.timedelta(days=1)
    recency = elapsed_days(F.col("last_purchase"), wall_clock(snapshot))
    table = (
        add_scores(metrics.withColumn("recency", recency), q)
        .transform(lambda d: add_segments(d, rules))
        .transform(lambda d: add_churn_label(d, churn_threshold))
        .transform(add_log_features)
    )
    return table.select(*RFM_COLUMNS)
