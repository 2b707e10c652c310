"""Jobs that clean raw invoice lines and profile their quality.

Each job takes a Spark session and a folder of Parquet tables and returns a
DataFrame. ``clean_transactions`` also writes the clean table and a CSV export.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.numeric import exact_mean_half_even, round_decimal_half_even, round_half_even
from tillroll.operators import cleaning
from tillroll.plans._sql import CLEAN_LINES_CTE, with_ctes
from tillroll.session import materialize, new_output_dir
from tillroll.sources.csv_files import write_csv
from tillroll.sources.tables import LINE_COLUMNS, invoice_lines

log = logging.getLogger(__name__)


def clean_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean lines computed lazily from the raw table (no write)."""
    return cleaning.clean_lines(invoice_lines(spark, tables_dir))


def write_clean_lines(clean: DataFrame, out_dir: str, csv: bool = True) -> DataFrame:
    """Write clean lines as Parquet (and a headed CSV export) and read them back."""
    table_dir = f"{out_dir}/clean_lines"
    clean.write.mode("overwrite").parquet(table_dir)
    written = clean.sparkSession.read.parquet(table_dir)
    if csv:
        write_csv(written, f"{out_dir}/clean_lines_csv")
    return written


def log_funnel(funnel: DataFrame) -> None:
    """Log the rows removed at each cleaning step (six small rows)."""
    for row in funnel.orderBy("step_no").collect():
        log.info("cleaning step %d %-12s rows=%d", row.step_no, row.step, row.rows)


def clean_transactions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean raw invoice lines, log the funnel, write the table and its CSV export.

    Returns the written clean table: invoice lines without a customer,
    cancellations and non-positive lines removed, one copy per distinct line,
    plus total_amount, year_month, day_of_week (Monday 0) and hour.
    """
    raw = invoice_lines(spark, tables_dir)
    out = new_output_dir(spark, "clean_transactions", out_dir)
    written = write_clean_lines(cleaning.clean_lines(raw), out)
    log_funnel(cleaning.cleaning_funnel_from_clean(raw, written))
    return written


def cleaning_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows removed at each cleaning step, each under the first step that drops it."""
    return cleaning.cleaning_funnel(invoice_lines(spark, tables_dir))


def missing_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null count and percentage (2 dp, half to even) for every raw column."""
    raw = invoice_lines(spark, tables_dir)
    counts = raw.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in LINE_COLUMNS],
    )
    rows = F.inline(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("null_count"))
                for c in LINE_COLUMNS
            ]
        )
    )
    return counts.select("_rows", rows).select(
        "column_name",
        "null_count",
        round_half_even(F.try_divide(F.col("null_count") * F.lit(100.0), F.col("_rows")), 2).alias("null_pct"),
    )


def anomaly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overlapping counts of repeated rows, cancellations, negative quantities and non-positive prices."""
    raw = invoice_lines(spark, tables_dir)
    grouped = cleaning.with_copies_together(raw).groupBy(*LINE_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return grouped.agg(
        (F.sum("n") - F.count(F.lit(1))).cast("long").alias("duplicate_rows"),
        F.coalesce(F.sum(F.when(F.col("invoice_no").startswith("C"), F.col("n"))), F.lit(0))
        .cast("long")
        .alias("cancelled_rows"),
        F.coalesce(F.sum(F.when(F.col("quantity") < 0, F.col("n"))), F.lit(0)).cast("long").alias("negative_quantity"),
        F.coalesce(F.sum(F.when(F.col("unit_price") <= 0, F.col("n"))), F.lit(0))
        .cast("long")
        .alias("non_positive_price"),
    )


def _row_counts(df: DataFrame, prefix: str) -> DataFrame:
    return df.agg(
        F.count(F.lit(1)).alias(f"{prefix}rows"),
        F.count_distinct("customer_id").alias(f"{prefix}customers"),
        F.count_distinct("invoice_no").alias(f"{prefix}invoices"),
    )


def before_after_cleaning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct customers and distinct invoices before and after cleaning."""
    raw = invoice_lines(spark, tables_dir)
    clean = cleaning.clean_lines(raw)
    raw_counts = _row_counts(raw, "raw_")
    clean_counts = _row_counts(clean, "clean_")
    # Both sides are one-row aggregates; read the clean side as scalar subqueries.
    metrics = ["rows", "customers", "invoices"]
    both = raw_counts.select(
        *[F.col(f"raw_{m}") for m in metrics],
        *[clean_counts.select(f"clean_{m}").scalar().alias(f"clean_{m}") for m in metrics],
    )
    stacked = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(m).alias("metric"),
                    F.col(f"raw_{m}").cast("long").alias("raw_value"),
                    F.col(f"clean_{m}").cast("long").alias("clean_value"),
                )
                for m in metrics
            ]
        )
    )
    return both.select(stacked).withColumn("removed", F.col("raw_value") - F.col("clean_value"))


def dataset_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row summary of the clean sales."""
    clean = materialize(clean_lines(spark, tables_dir))
    invoice_totals = (
        clean.where(F.col("invoice_no").isNotNull())
        .groupBy("invoice_no")
        .agg(F.sum("total_amount").alias("invoice_total"))
    )
    avg_order = invoice_totals.agg(exact_mean_half_even(F.sum("invoice_total"), F.count("invoice_total"))).scalar()
    return clean.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.count_distinct("invoice_no").alias("unique_invoices"),
        F.count_distinct("stock_code").alias("unique_products"),
        F.count_distinct("country").alias("unique_countries"),
        F.to_date(F.min("invoice_date")).alias("date_start"),
        F.to_date(F.max("invoice_date")).alias("date_end"),
        round_decimal_half_even(F.sum("total_amount"), 2).alias("total_revenue"),
    ).withColumn("avg_order_value", avg_order)


CLEANING_FUNNEL_SQL = (
    with_ctes(
        """
tagged AS (
    SELECT *,
           CASE WHEN customer_id IS NULL THEN 'no_customer'
                WHEN coalesce(starts_with(invoice_no, 'C'), false) THEN 'cancelled'
                WHEN NOT coalesce(quantity > 0 AND unit_price > 0, false) THEN 'not_positive'
           END AS step
    FROM invoice_lines
),
kept AS (SELECT DISTINCT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country
         FROM tagged WHERE step IS NULL)"""
    )
    + """
SELECT 1 AS step_no, 'raw' AS step, (SELECT count(*) FROM tagged) AS rows
UNION ALL SELECT 2, 'no_customer', (SELECT count(*) FROM tagged WHERE step = 'no_customer')
UNION ALL SELECT 3, 'cancelled', (SELECT count(*) FROM tagged WHERE step = 'cancelled')
UNION ALL SELECT 4, 'not_positive', (SELECT count(*) FROM tagged WHERE step = 'not_positive')
UNION ALL SELECT 5, 'duplicate', (SELECT count(*) FROM tagged WHERE step IS NULL) - (SELECT count(*) FROM kept)
UNION ALL SELECT 6, 'clean', (SELECT count(*) FROM kept)
"""
)

CLEAN_TRANSACTIONS_SQL = with_ctes(CLEAN_LINES_CTE) + "\nSELECT * FROM clean_lines"

MISSING_VALUES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    f"round_even(100.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*), 2) AS null_pct FROM invoice_lines"
    for c in LINE_COLUMNS
)

ANOMALY_COUNTS_SQL = """
SELECT (SELECT count(*) FROM invoice_lines)
         - (SELECT count(*) FROM (SELECT DISTINCT * FROM invoice_lines)) AS duplicate_rows,
       count(*) FILTER (WHERE starts_with(invoice_no, 'C')) AS cancelled_rows,
       count(*) FILTER (WHERE quantity < 0) AS negative_quantity,
       count(*) FILTER (WHERE unit_price <= 0) AS non_positive_price
FROM invoice_lines
"""

BEFORE_AFTER_CLEANING_SQL = (
    with_ctes(CLEAN_LINES_CTE)
    + """
SELECT metric, raw_value, clean_value, raw_value - clean_value AS removed FROM (
    SELECT 'rows' AS metric, (SELECT count(*) FROM invoice_lines) AS raw_value,
           (SELECT count(*) FROM clean_lines) AS clean_value
    UNION ALL
    SELECT 'customers', (SELECT count(DISTINCT customer_id) FROM invoice_lines),
           (SELECT count(DISTINCT customer_id) FROM clean_lines)
    UNION ALL
    SELECT 'invoices', (SELECT count(DISTINCT invoice_no) FROM invoice_lines),
           (SELECT count(DISTINCT invoice_no) FROM clean_lines)
)
"""
)

DATASET_SUMMARY_SQL = (
    with_ctes(CLEAN_LINES_CTE)
    + """
SELECT count(*) AS total_rows,
       count(DISTINCT customer_id) AS unique_customers,
       count(DISTINCT invoice_no) AS unique_invoices,
       count(DISTINCT stock_code) AS unique_products,
       count(DISTINCT country) AS unique_countries,
       CAST(min(invoice_date) AS DATE) AS date_start,
       CAST(max(invoice_date) AS DATE) AS date_end,
       round_even(sum(total_amount), 2) AS total_revenue,
       (SELECT round_even(avg(t), 2) FROM (SELECT sum(total_amount) AS t FROM clean_lines
                                           WHERE invoice_no IS NOT NULL GROUP BY invoice_no)) AS avg_order_value
FROM clean_lines
"""
)
