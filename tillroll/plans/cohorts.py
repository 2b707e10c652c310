"""Monthly acquisition cohorts and retention.

A customer's cohort is the month of their first dated purchase; the cohort
index of a later purchase is the number of calendar months since then.

Scale: lines first collapse to distinct (customer, month) pairs (a partial
aggregation, so a customer with millions of lines becomes a few dozen rows).
The first month per customer is a grouped minimum over those pairs, joined
back on the customer key; no window is partitioned by customer, which would
put the wholesale account's lines in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.calendar import month_start
from tillroll.functions.numeric import round_half_even
from tillroll.plans._sql import CLEAN_LINES_CTE, with_ctes
from tillroll.plans.cleaning import clean_lines
from tillroll.session import materialize


def cohort_counts_from_lines(clean: DataFrame) -> DataFrame:
    """Distinct active customers per (cohort month, cohort index)."""
    pairs = materialize(
        clean.where(F.col("invoice_date").isNotNull())
        .select("customer_id", month_start(F.col("invoice_date")).alias("order_month"))
        .distinct()
    )
    first = pairs.groupBy("customer_id").agg(F.min("order_month").alias("cohort_month"))
    joined = pairs.join(first, "customer_id")
    indexed = joined.withColumn(
        "cohort_index", F.months_between(F.col("order_month"), F.col("cohort_month")).cast("int")
    )
    return indexed.groupBy("cohort_month", "cohort_index").agg(F.count(F.lit(1)).alias("n_customers"))


def cohort_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct active customers per acquisition month and months since acquisition."""
    return cohort_counts_from_lines(clean_lines(spark, tables_dir))


def retention_matrix(counts: DataFrame, offsets: int, rounded_digits: int | None, fill_zero: bool) -> DataFrame:
    """Cohort x index retention over the ``offsets`` smallest indexes that occur.

    The matrix is long: one row per cohort and kept index. Indexes are picked by
    position among those that occur, not by value. The matrix has at most
    (months x offsets) cells, built from the small counts table.
    """
    counts = materialize(counts)
    kept = (
        counts.select("cohort_index")
        .distinct()
        .orderBy("cohort_index")
        .limit(offsets)
        .agg(F.array_sort(F.collect_list("cohort_index")))
        .scalar()
    )
    sizes = counts.where(F.col("cohort_index") == 0).select("cohort_month", F.col("n_customers").alias("_size"))
    grid = sizes.select("cohort_month", "_size", F.explode(kept).alias("cohort_index"))
    cells = grid.join(counts, ["cohort_month", "cohort_index"], "left")
    ratio = F.col("n_customers").cast("double") / F.col("_size").cast("double")
    if rounded_digits is not None:
        ratio = round_half_even(ratio, rounded_digits)
    if fill_zero:
        ratio = F.coalesce(ratio, F.lit(0.0))
    return cells.select("cohort_month", F.col("cohort_index").cast("int"), ratio.alias("retention"))


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retention over the first 12 indexes that occur, 3 dp, empty cells null."""
    return retention_matrix(cohort_counts(spark, tables_dir), 12, 3, fill_zero=False)


def cohort_retention_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retention over the first 13 indexes that occur, unrounded, empty cells 0."""
    return retention_matrix(cohort_counts(spark, tables_dir), 13, None, fill_zero=True)


_COHORT_CTE = """
pairs AS (
    SELECT DISTINCT customer_id, CAST(date_trunc('month', invoice_date) AS DATE) AS order_month
    FROM clean_lines WHERE invoice_date IS NOT NULL
),
counts AS (
    SELECT f.cohort_month,
           CAST(12 * (year(p.order_month) - year(f.cohort_month)) + month(p.order_month) - month(f.cohort_month) AS INTEGER) AS cohort_index,
           count(*) AS n_customers
    FROM pairs p JOIN (SELECT customer_id, min(order_month) AS cohort_month FROM pairs GROUP BY customer_id) f
      USING (customer_id)
    GROUP BY ALL
)"""

COHORT_COUNTS_SQL = with_ctes(CLEAN_LINES_CTE, _COHORT_CTE) + "\nSELECT * FROM counts"


def _retention_sql(offsets: int, rounded: bool, fill: bool) -> str:
    ratio = "CAST(c.n_customers AS DOUBLE) / s.size"
    if rounded:
        ratio = f"round_even({ratio}, 3)"
    if fill:
        ratio = f"coalesce({ratio}, 0.0)"
    return (
        with_ctes(CLEAN_LINES_CTE, _COHORT_CTE)
        + f"""
, kept AS (SELECT DISTINCT cohort_index FROM counts ORDER BY cohort_index LIMIT {offsets}),
sizes AS (SELECT cohort_month, n_customers AS size FROM counts WHERE cohort_index = 0)
SELECT s.cohort_month, k.cohort_index, {ratio} AS retention
FROM sizes s CROSS JOIN kept k
LEFT JOIN counts c ON c.cohort_month = s.cohort_month AND c.cohort_index = k.cohort_index
"""
    )


COHORT_RETENTION_SQL = _retention_sql(12, rounded=True, fill=False)
COHORT_RETENTION_FILLED_SQL = _retention_sql(13, rounded=False, fill=True)
