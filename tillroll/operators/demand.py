"""Forecasts of the units that each product will sell in the coming weeks.

Sales are cut into periods of 28 days, counted back from the day of the
forecast. A product is expected to sell the median of its last twelve periods,
which single large orders do not move, times one seasonal factor for the whole
shop: the one that would have forecast best in the same period a year earlier.

A product sold in fewer than half of these periods is expected to sell nothing;
that is the forecast with the least expected error in units.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DAYS = 28
# Periods that the median looks back, and periods in a year.
MEMORY, YEAR = 12, 13
FACTORS = [tenths / 10 for tenths in range(5, 21)]


def daily_units(clean: DataFrame) -> DataFrame:
    """Units sold per product and day. Lines without a product or time are left out."""
    dated = clean.where("stock_code is not null and invoice_date is not null")
    return dated.groupBy("stock_code", F.to_date("invoice_date").alias("day")).agg(F.sum("quantity").alias("units"))


def backtest_start(latest: dt.date) -> dt.date:
    """The latest Monday that a whole period of sales follows."""
    start = latest - dt.timedelta(days=DAYS)
    return start - dt.timedelta(days=start.weekday())


def expected(periods: Column, skip: int, reach: int) -> Column:
    """Median of the ``MEMORY`` periods after the first ``skip``, or of as many as ``reach`` back to the first sales."""
    n = max(1, min(MEMORY, reach - skip))
    ranked = F.sort_array(F.slice(periods, skip + 1, n))
    return (F.get(ranked, (n - 1) // 2) + F.get(ranked, n // 2)) / 2


def forecast(daily: DataFrame, start: dt.date) -> DataFrame:
    """For each product sold before ``start``: ``units`` sold in the period from then on, and ``predicted_units``.

    The prediction uses nothing sold on or after ``start``. ``daily`` is read
    several times, so pass a stored table.
    """
    period = F.floor((F.date_diff(F.lit(start), "day") - 1) / DAYS).cast("int")
    # Later periods are of no use, but their products still get a row.
    oldest = MEMORY + YEAR
    by_period = daily.groupBy("stock_code", F.least(period, F.lit(oldest)).alias("period")).agg(F.sum("units").alias("units"))
    sold = F.map_from_entries(F.collect_list(F.struct("period", "units")))
    products = by_period.where("period >= -1").groupBy("stock_code").agg(sold.alias("sold"), F.max("period").alias("first")).where("first >= 0")
    units_in = lambda p: F.coalesce(F.try_element_at("sold", p), F.lit(0))
    past = F.transform(F.sequence(F.lit(0), F.lit(oldest - 1)), units_in)
    products = products.select("stock_code", "first", units_in(F.lit(-1)).alias("units"), past.alias("past"))

    reach = min((products.agg(F.max("first")).first()[0] or 0) + 1, oldest)
    factor = 1.0
    if reach > YEAR:
        usual = expected(F.col("past"), YEAR, reach)
        missed = [F.sum(F.abs(F.get("past", YEAR - 1) - f * usual)) for f in FACTORS]
        errors = products.agg(*missed).first()
        factor = min(zip(errors, FACTORS))[1]
    predicted = expected(F.col("past"), 0, reach) * factor
    return products.select(F.lit(start).alias("from_date"), "stock_code", "units", predicted.alias("predicted_units"))
