"""Matching cancelled goods with the purchases they reverse.

A cancellation names a customer, a product and a price, but not its purchase. It
takes back the units bought last. A customer's units of one product at one price
thus form a stack: purchases put units on it and cancellations take them off the
top. What remains of a purchase follows from the lowest height that the stack has
afterwards, so running sums and minima settle every purchase without a loop.

Scale: the stack is followed within each day first, and one row per day then
links the days. However often the wholesale account buys a product, no task
needs more of it than one day's purchases, or one row for each day.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.cleaning import dedupe_lines, is_cancellation, removal_step
from tillroll.session import materialize

GOODS = ["customer_id", "stock_code", "unit_price"]
PURCHASE = ["customer_id", "invoice_no", "stock_code", "unit_price", "invoice_date"]


def stock_moves(lines: DataFrame) -> DataFrame:
    """Units bought (positive) and cancelled (negative), one row for each combination of ``PURCHASE``.

    Purchases are the lines that cleaning keeps. Lines equal in all columns count once.
    """
    cancelled = is_cancellation() & (F.col("quantity") < 0)
    return dedupe_lines(lines.where(removal_step().isNull() | cancelled)).groupBy(*PURCHASE).agg(F.sum("quantity").alias("units"))


def match_returns(moves: DataFrame) -> DataFrame:
    """Add ``matched``: units of a purchase that were taken back, or of a cancellation that had a purchase.

    A cancellation takes units bought no later than itself, the latest first.
    Rows with a null among the columns of ``PURCHASE`` match nothing.
    """
    moves = materialize(moves)
    complete = reduce(Column.__and__, [F.col(c).isNotNull() for c in PURCHASE])
    day = [*GOODS, "day"]
    order = ["invoice_date", "cancels", "invoice_no"]
    within_day = Window.partitionBy(*day).orderBy(*order)
    # Changes of height since the day began, and the lowest so far.
    changes = (
        moves.where(complete)
        .withColumns({"day": F.to_date("invoice_date"), "cancels": F.col("units") < 0})
        .withColumn("change", F.sum("units").over(within_day))
        .withColumn("lowest", F.min("change").over(within_day))
    )
    heights = changes.join(_day_heights(changes.groupBy(*day).agg(F.sum("units").alias("units"), F.min("change").alias("lowest_of_day"))), day)
    # Cancelled units that find the stack empty do not lower it.
    height = F.col("start") + F.col("change") - F.least(F.lit(0), F.col("start") + F.col("lowest"))
    backwards = Window.partitionBy(*day).orderBy(*[F.desc(c) for c in order]).rowsBetween(Window.unboundedPreceding, -1)
    settled = (
        heights.withColumn("height", height)
        .withColumn("before", F.coalesce(F.lag("height").over(within_day), "start"))
        .withColumn("later", F.least(F.min("height").over(backwards), "lowest_later", "height"))
    )
    left = F.greatest(F.col("later") - F.col("before"), F.lit(0))
    matched = F.when(F.col("cancels"), F.col("before") - F.col("height")).otherwise(F.col("units") - left)
    unmatched = moves.where(~complete).withColumn("matched", F.lit(0).cast("long"))
    return settled.select(*moves.columns, matched.alias("matched")).unionByName(unmatched)


def _day_heights(days: DataFrame) -> DataFrame:
    """For each day of a stack: its height at the ``start`` and the ``lowest_later``, on any later day."""
    earlier = Window.partitionBy(*GOODS).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy(*GOODS).orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    return (
        days.withColumn("sum", F.coalesce(F.sum("units").over(earlier), F.lit(0)))
        .withColumn("start", F.col("sum") - F.least(F.lit(0), F.min(F.col("sum") + F.col("lowest_of_day")).over(earlier)))
        .withColumn("lowest_later", F.min(F.greatest(F.lit(0), F.col("start") + F.col("lowest_of_day"))).over(later))
        .select(*GOODS, "day", "start", "lowest_later")
    )


def net_purchases(matched: DataFrame) -> DataFrame:
    """Purchases with the units ``sold`` and ``returned`` and the amount that the customer still pays."""
    kept = (F.col("units") - F.col("matched")).cast("decimal(20,0)")
    return matched.where("units > 0").select(
        *PURCHASE, F.col("units").alias("sold"), F.col("matched").alias("returned"), (kept * F.col("unit_price")).cast("decimal(38,3)").alias("net_amount")
    )


def unmatched_returns(matched: DataFrame) -> DataFrame:
    """Cancelled ``units`` for which no purchase was left."""
    return matched.where("units < 0 and matched < -units").select(*PURCHASE, (-F.col("units") - F.col("matched")).alias("units"))
