"""Job on sales net of cancelled goods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import returns, rfm
from tillroll.session import new_output_dir
from tillroll.sources.tables import line_arrivals


def net_sales(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Take cancelled goods off the purchases they reverse; return every purchase with what the customer kept.

    Writes these purchases, the cancelled units that match none, and the
    customer table of what customers kept.
    """
    out = new_output_dir(spark, "net_sales", out_dir)
    returns.match_returns(returns.stock_moves(line_arrivals(spark, tables_dir))).write.parquet(f"{out}/matched")
    matched = spark.read.parquet(f"{out}/matched")
    returns.unmatched_returns(matched).write.parquet(f"{out}/unmatched_returns")
    returns.net_purchases(matched).write.parquet(f"{out}/purchases")
    purchases = spark.read.parquet(f"{out}/purchases")
    kept = purchases.where("returned < sold").withColumnRenamed("net_amount", "total_amount")
    rfm.build_rfm_table(kept).write.parquet(f"{out}/customers")
    return purchases
