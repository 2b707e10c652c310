"""Cleaning raw invoice lines into the sales table.

The steps run in a fixed order: drop lines without a customer, drop
cancellations (invoice numbers starting with upper-case ``C``), keep lines with
positive quantity and price, and keep one copy of lines equal in all eight
columns. Then the line amount and calendar columns are added.

Each filter is a plain predicate, so Catalyst pushes them into the Parquet scan.
The only shuffle is the deduplication. Lines are dealt over tasks before any are
compared, as few have copies: collapsing them where they are read would hold
nearly every line of an input split in memory.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.calendar import day_of_week, hour_of_day, year_month
from tillroll.session import materialize
from tillroll.sources.tables import LINE_COLUMNS

CLEAN_COLUMNS = LINE_COLUMNS + ["total_amount", "year_month", "day_of_week", "hour"]

# Lines that one task compares at a time; with what comparing takes, some 200 MB.
LINES_PER_TASK = 500_000

# Hashes of lines that are sent to every task at most, some 60 MB.
BROADCAST_HASHES = 2_000_000

# Cleaning steps in order, as (name, predicate that marks a line removed).
STEP_NO_CUSTOMER = "no_customer"
STEP_CANCELLED = "cancelled"
STEP_NOT_POSITIVE = "not_positive"
STEP_DUPLICATE = "duplicate"


def has_customer() -> Column:
    """True for lines with a customer id."""
    return F.col("customer_id").isNotNull()


def is_cancellation() -> Column:
    """True for invoices starting with upper-case 'C'; null invoice numbers are kept."""
    return F.coalesce(F.col("invoice_no").startswith("C"), F.lit(False))


def is_positive_line() -> Column:
    """Quantity and price both above zero; a null in either fails."""
    return F.coalesce((F.col("quantity") > 0) & (F.col("unit_price") > 0), F.lit(False))


def removal_step() -> Column:
    """Name of the first filter step that removes a line, null if none does."""
    return (
        F.when(~has_customer(), F.lit(STEP_NO_CUSTOMER))
        .when(is_cancellation(), F.lit(STEP_CANCELLED))
        .when(~is_positive_line(), F.lit(STEP_NOT_POSITIVE))
    )


def known_customers(df: DataFrame) -> DataFrame:
    """Drop lines without a customer (guest sales and write-offs)."""
    return df.filter(has_customer())


def drop_cancellations(df: DataFrame) -> DataFrame:
    """Drop cancellations: invoice numbers starting with upper-case 'C'."""
    return df.filter(F.col("invoice_no").isNull() | ~F.col("invoice_no").startswith("C"))


def positive_lines(df: DataFrame) -> DataFrame:
    """Keep lines whose quantity and price are both above zero."""
    return df.filter((F.col("quantity") > 0) & (F.col("unit_price") > 0))


def with_copies_together(df: DataFrame) -> DataFrame:
    """Deal lines over tasks so that lines equal in all eight columns meet in one.

    Lines are counted first: where the session's shuffle partitions would hold
    more than ``LINES_PER_TASK`` each, there are as many more tasks as it takes.
    """
    tasks = math.ceil(df.count() / LINES_PER_TASK)
    if tasks <= int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df.repartition(*LINE_COLUMNS)
    return df.repartition(tasks, *LINE_COLUMNS)


def dedupe_lines(df: DataFrame) -> DataFrame:
    """Keep one copy of lines equal in all eight columns (nulls compare equal)."""
    return with_copies_together(df).dropDuplicates(LINE_COLUMNS)


def lines_not_in(new: DataFrame, stored: DataFrame) -> DataFrame:
    """The rows of ``new`` whose line ``stored`` lacks; lines are equal in all eight columns, nulls too.

    Hashes tell which lines may be in both, and these are compared in full. So
    all other lines stay where they are. Both tables are read several times.
    """
    new, stored = (df.withColumn("_hash", F.xxhash64(*LINE_COLUMNS)) for df in (new, stored))
    shared = materialize(new.select("_hash").join(stored.select("_hash"), "_hash", "left_semi").distinct())
    if shared.count() > BROADCAST_HASHES:
        return _without_equal_lines(new, stored).drop("_hash")
    shared = F.broadcast(shared)
    suspects, held = (df.join(shared, "_hash", "left_semi") for df in (new, stored))
    return new.join(shared, "_hash", "left_anti").unionByName(_without_equal_lines(suspects, held)).drop("_hash")


def _without_equal_lines(new: DataFrame, stored: DataFrame) -> DataFrame:
    same = [F.col(f"new.{c}").eqNullSafe(F.col(f"stored.{c}")) for c in LINE_COLUMNS]
    return new.alias("new").join(stored.alias("stored"), same, "left_anti")


def add_line_features(df: DataFrame) -> DataFrame:
    """Add total_amount (exact decimal product) and the calendar columns."""
    ts = F.col("invoice_date")
    return df.select(
        *LINE_COLUMNS,
        (F.col("quantity").cast("decimal(20,0)") * F.col("unit_price")).alias("total_amount"),
        year_month(ts).alias("year_month"),
        day_of_week(ts).alias("day_of_week"),
        hour_of_day(ts).alias("hour"),
    )


def filter_lines(raw: DataFrame) -> DataFrame:
    """The three row filters of cleaning, without deduplication."""
    return raw.transform(known_customers).transform(drop_cancellations).transform(positive_lines)


def clean_lines(raw: DataFrame) -> DataFrame:
    """Raw invoice lines to clean lines with derived columns."""
    return filter_lines(raw.select(*LINE_COLUMNS)).transform(dedupe_lines).transform(add_line_features)


def _stack_funnel(totals: DataFrame) -> DataFrame:
    """Six (step_no, step, rows) rows from a one-row table of step totals."""
    steps = ["raw", STEP_NO_CUSTOMER, STEP_CANCELLED, STEP_NOT_POSITIVE, STEP_DUPLICATE, "clean"]
    stacked = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(i + 1).alias("step_no"),
                    F.lit(name).alias("step"),
                    F.coalesce(F.col(name), F.lit(0)).cast("long").alias("rows"),
                )
                for i, name in enumerate(steps)
            ]
        )
    )
    return totals.select(stacked)


def _step_totals(grouped: DataFrame) -> list:
    def rows_in(step):
        return F.sum(F.when(F.col("step") == step, F.col("n")).otherwise(0)).alias(step)

    return [
        F.sum("n").alias("raw"),
        rows_in(STEP_NO_CUSTOMER),
        rows_in(STEP_CANCELLED),
        rows_in(STEP_NOT_POSITIVE),
        F.sum(F.when(F.col("step").isNull(), F.col("n")).otherwise(0)).alias("_kept"),
    ]


def cleaning_funnel(raw: DataFrame) -> DataFrame:
    """Rows removed at each cleaning step, each row under the first step that drops it.

    One shuffle: lines are grouped by their removal step and all eight columns,
    which both counts the filter steps and finds the distinct surviving lines.
    Returns six rows (step_no, step, rows): raw, the four removal steps, clean.
    """
    grouped = with_copies_together(raw).groupBy(removal_step().alias("step"), *LINE_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    totals = grouped.agg(*_step_totals(grouped), F.count_if(F.col("step").isNull()).alias("clean"))
    return _stack_funnel(totals.withColumn(STEP_DUPLICATE, F.col("_kept") - F.col("clean")))


def cleaning_funnel_from_clean(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """The same funnel when the clean lines are already written.

    The filter steps need only a count per step of the raw lines (four groups,
    combined on the map side); the duplicates are the surviving lines minus the
    rows of the clean table, so no second deduplication runs.
    """
    per_step = raw.groupBy(removal_step().alias("step")).agg(F.count(F.lit(1)).alias("n"))
    clean_rows = clean.agg(F.count(F.lit(1))).scalar()
    totals = per_step.agg(*_step_totals(per_step)).withColumn("clean", clean_rows)
    return _stack_funnel(totals.withColumn(STEP_DUPLICATE, F.col("_kept") - F.col("clean")))
