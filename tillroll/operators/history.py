"""Customers as they stood at each month start, and what they bought afterwards.

Sales are first summed per customer and month. Running sums over a customer's
months give the state at every later month start, so no line is compared with
each snapshot. The outcome period after a snapshot reaches into a few months;
each month carries one partial sum for every snapshot whose period covers part
of it.

Scale: all groups are sums combined before the shuffle. A customer has at most
one row per month, whatever they buy, so the window over a customer's months
stays small for the largest account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.numeric import elapsed_days
from tillroll.operators.rfm import add_scores, add_segments
from tillroll.session import materialize

HISTORY_COLUMNS = [
    "snapshot",
    "customer_id",
    "recency",
    "frequency",
    "monetary",
    "r_score",
    "f_score",
    "m_score",
    "rfm_score",
    "segment",
    "next_revenue",
    "churned",
]
# No month is shorter.
SHORTEST_MONTH = 28


def monthly_sales(clean: DataFrame, horizon_days: int) -> DataFrame:
    """Per customer and month: revenue, last purchase, invoices not seen before, and ``ahead``.

    ``ahead[j]`` is the revenue that falls within ``horizon_days`` of the month
    start j months earlier, null without such lines.
    """
    lags = range(-(-horizon_days // SHORTEST_MONTH))
    month = F.trunc("invoice_date", "month")
    ends = [F.date_add(F.add_months(month, -j), horizon_days).cast("timestamp_ntz") for j in lags]
    per_invoice = clean.where("invoice_date is not null and customer_id is not null").groupBy(
        "customer_id", "invoice_no", month.alias("month")
    ).agg(
        F.sum("total_amount").alias("revenue"),
        F.max("invoice_date").alias("last_purchase"),
        *[F.sum(F.when(F.col("invoice_date") < end, F.col("total_amount"))).alias(f"ahead{j}") for j, end in zip(lags, ends)],
    )
    # An invoice may run over several months; it counts from its first one.
    first = F.col("month") == F.min("month").over(Window.partitionBy("customer_id", "invoice_no"))
    return (
        per_invoice.withColumn("new", (first & F.col("invoice_no").isNotNull()).cast("long"))
        .groupBy("customer_id", "month")
        .agg(
            F.sum("revenue").cast("decimal(38,3)").alias("revenue"),
            F.max("last_purchase").alias("last_purchase"),
            F.sum("new").alias("new_invoices"),
            F.array(*[F.sum(f"ahead{j}").cast("decimal(38,3)") for j in lags]).alias("ahead"),
        )
    )


def states(monthly: DataFrame) -> DataFrame:
    """Recency, frequency and monetary value at each month start after a customer's first purchase."""
    # One date per calendar month with sales.
    months = monthly.agg(F.array_sort(F.collect_set("month"))).scalar()
    so_far = Window.partitionBy("customer_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    following = F.lead("month").over(Window.partitionBy("customer_id").orderBy("month"))
    running = monthly.select(
        "customer_id",
        "month",
        F.coalesce(following, F.lit("9999-12-31").cast("date")).alias("until"),
        F.sum("new_invoices").over(so_far).alias("frequency"),
        F.sum("revenue").over(so_far).cast("decimal(38,3)").alias("monetary"),
        F.max("last_purchase").over(so_far).alias("last_purchase"),
        months.alias("months"),
    )
    later = F.filter("months", lambda m: (m > F.col("month")) & (m <= F.col("until")))
    dated = running.select("customer_id", "frequency", "monetary", "last_purchase", F.explode(later).alias("snapshot"))
    recency = elapsed_days(F.col("last_purchase"), F.col("snapshot").cast("timestamp_ntz"))
    return dated.select("snapshot", "customer_id", recency.alias("recency"), "frequency", "monetary")


def outcomes(monthly: DataFrame) -> DataFrame:
    """Revenue within the horizon after a month start, for customers who bought something in it."""
    return (
        monthly.select("customer_id", "month", F.posexplode("ahead").alias("lag", "revenue"))
        .where("revenue is not null")
        .groupBy(F.add_months("month", -F.col("lag")).alias("snapshot"), "customer_id")
        .agg(F.sum("revenue").cast("decimal(38,3)").alias("next_revenue"))
    )


def customer_history(clean: DataFrame, horizon_days: int = 90) -> DataFrame:
    """One row per month start and customer who had bought before it (``HISTORY_COLUMNS``).

    Scores and segments compare the customers of one snapshot. ``next_revenue``
    is what the customer spent in the next ``horizon_days`` and ``churned`` is 1
    if they bought nothing; both are null where the sales end before that.
    Lines without a time or customer are left out; without any others the
    result is empty.
    """
    monthly = materialize(monthly_sales(clean, horizon_days))
    scored = add_segments(add_scores(materialize(states(monthly)), within=["snapshot"]))
    latest = monthly.agg(F.max("last_purchase")).scalar()
    known = F.date_add("snapshot", horizon_days).cast("timestamp_ntz") <= latest
    return scored.join(outcomes(monthly), ["snapshot", "customer_id"], "left").select(
        *HISTORY_COLUMNS[:-2],
        F.when(known, F.coalesce("next_revenue", F.lit(0).cast("decimal(38,3)"))).alias("next_revenue"),
        F.when(known, F.col("next_revenue").isNull().cast("int")).alias("churned"),
    )


def segment_moves(history: DataFrame) -> DataFrame:
    """Customers by snapshot, segment before it ('New' for first-time customers) and segment at it.

    ``share`` is their part of all customers with the same snapshot and earlier segment.
    """
    before = F.lag("segment").over(Window.partitionBy("customer_id").orderBy("snapshot"))
    moves = (
        history.select("snapshot", F.coalesce(before, F.lit("New")).alias("from_segment"), F.col("segment").alias("to_segment"))
        .groupBy("snapshot", "from_segment", "to_segment")
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    whole = F.sum("customers").over(Window.partitionBy("snapshot", "from_segment"))
    return moves.withColumn("share", F.col("customers") / whole)


def purchase_rhythm(lines: DataFrame) -> DataFrame:
    """Customers with two or more purchase days: their usual gap in days, and how long they have been silent.

    ``silent_days`` runs to the latest sale to anyone. ``shorter_share`` is the
    part of a customer's gaps that were shorter than that; at 1 they have never
    been away for so long. Repeated lines change nothing, so ``lines`` need not
    be deduplicated. A customer has at most one row per calendar day.
    """
    days = materialize(
        lines.where("customer_id is not null and invoice_date is not null").select("customer_id", F.to_date("invoice_date").alias("day")).distinct()
    )
    latest = days.agg(F.max("day")).scalar()
    before = F.lag("day").over(Window.partitionBy("customer_id").orderBy("day"))
    gaps = days.withColumn("gap", F.date_diff("day", before)).withColumn("silent_days", F.date_diff(latest, F.max("day").over(Window.partitionBy("customer_id"))))
    return (
        gaps.where("gap is not null")
        .groupBy("customer_id", "silent_days")
        .agg(
            F.max("day").alias("last_purchase"),
            F.count("gap").alias("gaps"),
            F.median("gap").alias("median_gap"),
            F.avg((F.col("gap") < F.col("silent_days")).cast("int")).alias("shorter_share"),
        )
        .select("customer_id", "last_purchase", "gaps", "median_gap", "silent_days", "shorter_share")
    )
