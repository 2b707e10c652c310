"""Jobs on the customer table: RFM scoring, segments, concentration and samples."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.numeric import elapsed_days, mean_double, round_half_even
from tillroll.operators import rfm
from tillroll.operators.ordering import with_running_totals
from tillroll.operators.quantiles import exact_quantiles, quantile_column_name
from tillroll.operators.sampling import seeded_sample
from tillroll.plans._sql import CLEAN_LINES_CTE, RFM_CTES, with_ctes
from tillroll.plans.cleaning import clean_lines
from tillroll.session import new_output_dir
from tillroll.sources.csv_files import write_csv

AS_OF_SNAPSHOT = dt.datetime(2025, 6, 30, 0, 0, 0)


def customer_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 13-column customer table, computed from the raw lines (no write)."""
    return rfm.build_rfm_table(clean_lines(spark, tables_dir))


def rfm_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the customer table, write it as Parquet and headed CSV, and return it."""
    out = new_output_dir(spark, "rfm_table", out_dir)
    customer_table(spark, tables_dir).write.mode("overwrite").parquet(f"{out}/customers")
    written = spark.read.parquet(f"{out}/customers")
    write_csv(written, f"{out}/customers_csv")
    return written


def rfm_metrics_as_of(spark: SparkSession, tables_dir: str, snapshot: dt.datetime = AS_OF_SNAPSHOT) -> DataFrame:
    """Recency, frequency and monetary value at a given snapshot, later purchases kept."""
    return rfm.rfm_metrics(clean_lines(spark, tables_dir), snapshot)


def customer_base_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers, mean recency, frequency and monetary value, and churn percentage."""
    return customer_table(spark, tables_dir).agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg(F.col("recency").cast("double")).alias("avg_recency"),
        F.avg(F.col("frequency").cast("double")).alias("avg_frequency"),
        mean_double("monetary").alias("avg_monetary"),
        (F.avg(F.col("churn").cast("double")) * F.lit(100.0)).alias("churn_pct"),
    )


def segment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per segment: customers, rounded means and churn rate as a whole percent."""
    grouped = customer_table(spark, tables_dir).groupBy("segment").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.avg(F.col("recency").cast("double")).alias("_r"),
        F.avg(F.col("frequency").cast("double")).alias("_f"),
        mean_double("monetary").alias("_m"),
        F.avg(F.col("churn").cast("double")).alias("_c"),
    )
    return grouped.orderBy(F.col("_m").desc(), "segment").select(
        "segment",
        "customer_count",
        round_half_even("_r", 2).alias("avg_recency"),
        round_half_even("_f", 2).alias("avg_frequency"),
        round_half_even(F.col("_m").cast("double"), 2).alias("avg_monetary"),
        (round_half_even("_c", 2) * F.lit(100.0)).alias("churn_rate"),
    )


def segment_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per segment: customers, share of all customers and mean composite score."""
    grouped = customer_table(spark, tables_dir).groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"), F.avg("rfm_score").alias("avg_rfm_score")
    )
    # At most a dozen segment rows: an unpartitioned window over them is tiny.
    total = F.sum("customers").over(Window.partitionBy())
    return grouped.select(
        "segment",
        "customers",
        (F.col("customers") * F.lit(100.0) / total).alias("share_pct"),
        "avg_rfm_score",
    )


def score_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers at each value of the R, F and M scores."""
    scores = customer_table(spark, tables_dir).select(
        F.inline(
            F.array(
                F.struct(F.lit("R").alias("dimension"), F.col("r_score").alias("score")),
                F.struct(F.lit("F").alias("dimension"), F.col("f_score").alias("score")),
                F.struct(F.lit("M").alias("dimension"), F.col("m_score").alias("score")),
            )
        )
    )
    return scores.groupBy("dimension", "score").agg(F.count(F.lit(1)).alias("customers"))


def customer_stats_from_lines(clean: DataFrame) -> DataFrame:
    """Per customer: orders, revenue, items, mean line amount, first/last purchase, lifetime."""
    stats = clean.groupBy("customer_id").agg(
        F.count_distinct("invoice_no").alias("total_orders"),
        F.sum("total_amount").cast("decimal(38,3)").alias("total_revenue"),
        F.sum("quantity").cast("long").alias("total_items"),
        mean_double("total_amount").alias("avg_basket"),
        F.min("invoice_date").alias("first_purchase"),
        F.max("invoice_date").alias("last_purchase"),
    )
    return stats.withColumn("lifetime_days", elapsed_days(F.col("first_purchase"), F.col("last_purchase")))


def customer_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: orders, revenue, items, mean line amount, first/last purchase, lifetime."""
    return customer_stats_from_lines(clean_lines(spark, tables_dir))


def pareto_from_stats(stats: DataFrame) -> DataFrame:
    """Customers by revenue descending with running revenue and running shares."""
    ranked = with_running_totals(
        stats.select("customer_id", "total_revenue"),
        [F.col("total_revenue").desc(), F.col("customer_id").asc()],
        {"cum_revenue": F.col("total_revenue")},
        position="position",
    )
    total = ranked.agg(F.sum("total_revenue")).scalar()
    n = ranked.agg(F.count(F.lit(1))).scalar()
    return ranked.select(
        "customer_id",
        F.col("position").cast("long").alias("position"),
        "total_revenue",
        F.col("cum_revenue").cast("decimal(38,3)").alias("cum_revenue"),
        F.try_divide(F.col("cum_revenue").cast("double") * F.lit(100.0), total.cast("double")).alias(
            "cum_pct_revenue"
        ),
        (F.col("position") * F.lit(100.0) / n).alias("cum_pct_customers"),
    )


def pareto_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers by revenue descending with running revenue and running shares."""
    return pareto_from_stats(customer_stats(spark, tables_dir))


def pareto_top_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of revenue earned by the top 20% of customers (null under 5 customers)."""
    curve = pareto_curve(spark, tables_dir)
    return curve.agg(
        F.max(F.when(F.col("cum_pct_customers") <= 20.0, F.col("cum_pct_revenue"))).alias("top20_revenue_pct")
    )


def top_customers(spark: SparkSession, tables_dir: str, n: int = 200) -> DataFrame:
    """The n customers with the highest monetary value, ties by customer id."""
    top = customer_table(spark, tables_dir).orderBy(F.col("monetary").desc(), "customer_id").limit(n)
    # The window runs over at most n rows.
    rank = F.row_number().over(Window.orderBy(F.col("monetary").desc(), "customer_id")).cast("int")
    return top.select(
        rank.alias("rank"),
        "customer_id",
        "recency",
        "frequency",
        "monetary",
        "r_score",
        "f_score",
        "m_score",
        "rfm_score",
        "segment",
        "churn",
    )


def monetary_trim(spark: SparkSession, tables_dir: str, p: float = 0.99) -> DataFrame:
    """Customers with monetary strictly below its exact p-quantile, with that quantile."""
    table = customer_table(spark, tables_dir)
    cut = exact_quantiles(table, "monetary", [p]).select(quantile_column_name(p)).scalar()
    return table.where(F.col("monetary").cast("double") < cut).select(
        "customer_id", "monetary", cut.alias("p99")
    )


def customer_sample(spark: SparkSession, tables_dir: str, n: int = 3000, seed: int = 42) -> DataFrame:
    """A seeded sample of exactly min(n, customers) customers, independent of partitioning."""
    return seeded_sample(customer_table(spark, tables_dir), "customer_id", n, seed)


RFM_TABLE_SQL = with_ctes(RFM_CTES) + "\nSELECT * FROM rfm"

RFM_METRICS_AS_OF_SQL = (
    with_ctes(CLEAN_LINES_CTE)
    + """
SELECT customer_id, max(invoice_date) AS last_purchase,
       CAST(floor(epoch_us(TIMESTAMP '2025-06-30 00:00:00' - max(invoice_date)) / 86400000000.0) AS BIGINT) AS recency,
       count(DISTINCT invoice_no) AS frequency,
       CAST(sum(total_amount) AS DECIMAL(38,3)) AS monetary
FROM clean_lines
GROUP BY customer_id
HAVING max(invoice_date) IS NOT NULL
"""
)

CUSTOMER_BASE_SUMMARY_SQL = (
    with_ctes(RFM_CTES)
    + """
SELECT count(*) AS customers, avg(recency) AS avg_recency, avg(frequency) AS avg_frequency,
       avg(CAST(monetary AS DOUBLE)) AS avg_monetary, 100.0 * avg(churn) AS churn_pct
FROM rfm
"""
)

SEGMENT_SUMMARY_SQL = (
    with_ctes(RFM_CTES)
    + """
SELECT segment, count(*) AS customer_count,
       round_even(avg(recency), 2) AS avg_recency,
       round_even(avg(frequency), 2) AS avg_frequency,
       round_even(avg(CAST(monetary AS DOUBLE)), 2) AS avg_monetary,
       round_even(avg(churn), 2) * 100 AS churn_rate
FROM rfm GROUP BY segment
ORDER BY avg(monetary) DESC, segment
"""
)

SEGMENT_DISTRIBUTION_SQL = (
    with_ctes(RFM_CTES)
    + """
SELECT segment, count(*) AS customers,
       100.0 * count(*) / (SELECT count(*) FROM rfm) AS share_pct,
       avg(rfm_score) AS avg_rfm_score
FROM rfm GROUP BY segment
"""
)

SCORE_DISTRIBUTION_SQL = (
    with_ctes(RFM_CTES)
    + """
SELECT 'R' AS dimension, r_score AS score, count(*) AS customers FROM rfm GROUP BY r_score
UNION ALL SELECT 'F', f_score, count(*) FROM rfm GROUP BY f_score
UNION ALL SELECT 'M', m_score, count(*) FROM rfm GROUP BY m_score
"""
)

_CUSTOMER_STATS_CTE = """
stats AS (
    SELECT customer_id,
           count(DISTINCT invoice_no) AS total_orders,
           CAST(sum(total_amount) AS DECIMAL(38,3)) AS total_revenue,
           sum(quantity) AS total_items,
           avg(CAST(total_amount AS DOUBLE)) AS avg_basket,
           min(invoice_date) AS first_purchase,
           max(invoice_date) AS last_purchase,
           CAST(floor(epoch_us(max(invoice_date) - min(invoice_date)) / 86400000000.0) AS BIGINT) AS lifetime_days
    FROM clean_lines GROUP BY customer_id
)"""

CUSTOMER_STATS_SQL = with_ctes(CLEAN_LINES_CTE, _CUSTOMER_STATS_CTE) + "\nSELECT * FROM stats"

_PARETO_CTE = """
curve AS (
    SELECT customer_id,
           row_number() OVER w AS position,
           total_revenue,
           sum(total_revenue) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_revenue,
           100.0 * CAST(sum(total_revenue) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
             / CAST(sum(total_revenue) OVER () AS DOUBLE) AS cum_pct_revenue,
           100.0 * row_number() OVER w / count(*) OVER () AS cum_pct_customers
    FROM stats
    WINDOW w AS (ORDER BY total_revenue DESC, customer_id)
)"""

PARETO_CURVE_SQL = with_ctes(CLEAN_LINES_CTE, _CUSTOMER_STATS_CTE, _PARETO_CTE) + "\nSELECT * FROM curve"

PARETO_TOP_SHARE_SQL = (
    with_ctes(CLEAN_LINES_CTE, _CUSTOMER_STATS_CTE, _PARETO_CTE)
    + "\nSELECT max(cum_pct_revenue) FILTER (WHERE cum_pct_customers <= 20) AS top20_revenue_pct FROM curve"
)

TOP_CUSTOMERS_SQL = (
    with_ctes(RFM_CTES)
    + """
SELECT CAST(row_number() OVER (ORDER BY monetary DESC, customer_id) AS INTEGER) AS rank,
       customer_id, recency, frequency, monetary, r_score, f_score, m_score, rfm_score, segment, churn
FROM rfm ORDER BY monetary DESC, customer_id LIMIT 200
"""
)

MONETARY_TRIM_SQL = (
    with_ctes(RFM_CTES)
    + """
SELECT customer_id, monetary, p.p99
FROM rfm, (SELECT quantile_cont(CAST(monetary AS DOUBLE), 0.99) AS p99 FROM rfm) p
WHERE CAST(monetary AS DOUBLE) < p.p99
"""
)
