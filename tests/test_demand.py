"""Demand forecasts: sums of units, no look ahead, and less error than repeating the last period."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillroll.operators import demand
from tillroll.operators.cleaning import clean_lines
from tillroll.plans.demand import product_demand
from tillroll.session import materialize
from tillroll.sources.tables import invoice_lines


@pytest.fixture(scope="module")
def daily(spark, tables_dirs):
    return materialize(demand.daily_units(clean_lines(invoice_lines(spark, tables_dirs["sf0.01"]))))


def test_job_matches_daily_sums_and_beats_the_last_period(spark, tables_dirs, daily, tmp_path):
    found = product_demand(spark, tables_dirs["sf0.01"], str(tmp_path)).collect()
    start = found[0].from_date
    latest = daily.agg(F.max("day")).first()[0]
    assert start.weekday() == 0 and 28 <= (latest - start).days < 35
    actual, before, known = {}, {}, set()
    for code, day, units in daily.collect():
        known |= {code} if day < start else set()
        for sums, first in ((actual, start), (before, start - dt.timedelta(days=28))):
            if 0 <= (day - first).days < 28:
                sums[code] = sums.get(code, 0) + units
    assert {r.stock_code: r.units for r in found} == {c: actual.get(c, 0) for c in known}
    assert min(r.predicted_units for r in found) >= 0
    assert sum(abs(r.predicted_units - r.units) for r in found) <= sum(abs(before.get(c, 0) - actual.get(c, 0)) for c in known)
    coming = spark.read.parquet(f"{tmp_path}/product_demand/*/next_period")
    assert coming.first().from_date == latest + dt.timedelta(days=1) and coming.count() >= len(known)


def test_later_sales_leave_the_forecast_alone(daily):
    start = dt.date(2025, 9, 1)
    changed = daily.where(F.col("day") < F.lit(start)).union(daily.where(F.col("day") >= F.lit(start)).withColumn("units", F.col("units") * 9))
    before, after = (demand.forecast(d, start).drop("units") for d in (daily, changed))
    assert before.exceptAll(after).isEmpty() and before.count() > 1000


def test_forecast_follows_median_and_season(spark):
    # Invented sales: A sells 10 a period, and 20 in the period a year before; B sold once; C starts later.
    start = dt.date(2025, 6, 2)
    day = lambda period: start - dt.timedelta(days=28 * period + 1)
    rows = [("A", day(p), 20 if p == 12 else 10) for p in range(25)] + [("B", day(3), 500), ("C", start, 5), ("A", start, 7)]
    table = spark.createDataFrame(rows, "stock_code string, day date, units long")
    assert {r[1]: (r[2], r[3]) for r in demand.forecast(table, start).collect()} == {"A": (7, 20.0), "B": (0, 0.0)}
    young = table.where(F.col("day") >= F.lit(day(1)))
    assert {r[1]: r[3] for r in demand.forecast(young, start).collect()} == {"A": 10.0}
    assert demand.forecast(table.limit(0), start).isEmpty()
