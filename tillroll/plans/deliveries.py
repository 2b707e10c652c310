"""Loading delivered CSV files into a stored sales table, each line once.

The sales table is a folder of Parquet files by month. A load adds the clean
lines that the table does not hold yet, so files may come in any order, in
several runs, or again after a failure. Loads into one table run one at a time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators import cleaning, rfm
from tillroll.plans.landed import write_parsed
from tillroll.session import new_output_dir, read_if_present
from tillroll.sources.csv_files import read_invoice_csv, write_csv
from tillroll.sources.tables import INVOICE_LINE_SCHEMA, LINE_COLUMNS

SALES_SCHEMA = T.StructType(
    [
        *INVOICE_LINE_SCHEMA.fields,
        T.StructField("total_amount", T.DecimalType(33, 3)),
        T.StructField("year_month", T.StringType()),
        T.StructField("day_of_week", T.IntegerType()),
        T.StructField("hour", T.IntegerType()),
    ]
)


def sales_table(spark: SparkSession, store: str) -> DataFrame | None:
    """The stored sales table of ``store``, or None before the first load."""
    return read_if_present(spark, f"{store.rstrip('/')}/sales", SALES_SCHEMA)


def add_sales(clean: DataFrame, store: str) -> DataFrame:
    """Append the clean lines that the sales table lacks; return the whole table.

    Lines are the same when all eight input columns are equal, nulls too. Only
    the months that occur in ``clean`` are read and compared.
    """
    spark = clean.sparkSession
    # Lines just cleaned lie together already, and are not dealt out again.
    new = lacking = clean.select(SALES_SCHEMA.names).dropDuplicates(LINE_COLUMNS)
    stored = sales_table(spark, store)
    if stored is not None:
        new = new.persist()
        # One value per calendar month.
        months = [r.year_month for r in new.select("year_month").distinct().collect()]
        same_months = F.col("year_month").isin([m for m in months if m]) | (F.col("year_month").isNull() & F.lit(None in months))
        lacking = cleaning.lines_not_in(new, stored.where(same_months))
    # Months go to tasks whole where they are small, and are split where they are large.
    # What follows from a line's own columns is worked out again behind that.
    dealt = lacking.select(*LINE_COLUMNS, "year_month").hint("rebalance", "year_month")
    cleaning.add_line_features(dealt).write.mode("append").partitionBy("year_month").parquet(f"{store.rstrip('/')}/sales")
    new.unpersist()
    return sales_table(spark, store)


def load_deliveries(spark: SparkSession, paths: Sequence[str] | str, store: str, out_dir: str | None = None) -> DataFrame:
    """Load CSV files by path into the sales table of ``store``; return the customer table of all sales.

    Every header is checked before any table changes. Parsed lines, the
    quarantine (file, line number, reason, text) and the customer table with its
    CSV export are written to a new folder for the run.
    """
    out = new_output_dir(spark, "load_deliveries", out_dir)
    lines = write_parsed(*read_invoice_csv(spark, paths), out)
    sales = add_sales(cleaning.clean_lines(lines), store)
    rfm.build_rfm_table(sales).write.mode("overwrite").parquet(f"{out}/customers")
    customers = spark.read.parquet(f"{out}/customers")
    write_csv(customers, f"{out}/customers_csv")
    return customers
