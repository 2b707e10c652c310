"""Job on product demand: a forecast for reordering stock, and its test on the last weeks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import demand
from tillroll.plans.cleaning import clean_lines
from tillroll.session import materialize, new_output_dir


def product_demand(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Units sold per product in the last full test period, beside what earlier sales foretold.

    Writes that comparison, and the forecast for the 28 days after the latest
    sale. Without dated sales both are empty.
    """
    out = new_output_dir(spark, "product_demand", out_dir)
    daily = materialize(demand.daily_units(clean_lines(spark, tables_dir)))
    latest = daily.agg(F.max("day")).first()[0] or dt.date(1970, 1, 1)
    demand.forecast(daily, latest + dt.timedelta(days=1)).drop("units").write.parquet(f"{out}/next_period")
    demand.forecast(daily, demand.backtest_start(latest)).write.parquet(f"{out}/backtest")
    return spark.read.parquet(f"{out}/backtest")
