"""Sales reports over clean lines: months, weekdays, countries, products, headlines.

Every report is a grouped aggregate with map-side partial aggregation, so hot
keys (the UK holds most lines) are combined before the shuffle. Distinct counts
are exact. Top-k reports use ``orderBy().limit()``, which Spark runs as a
per-task top-k followed by one small merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import weekday_name
from tillroll.functions.numeric import mean_double, round_half_even, safe_ratio
from tillroll.operators import rfm
from tillroll.plans._sql import CLEAN_LINES_CTE, RFM_CTES, with_ctes
from tillroll.plans.cleaning import clean_lines
from tillroll.session import materialize


def _rank_top(df: DataFrame, order: list, n: int) -> DataFrame:
    """The first n rows in ``order`` with rank 1..n (the window sees at most n rows)."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per calendar month that has sales, in month order."""
    clean = clean_lines(spark, tables_dir)
    return (
        clean.where(F.col("year_month").isNotNull())
        .groupBy("year_month")
        .agg(F.sum("total_amount").cast("decimal(38,3)").alias("revenue"))
        .orderBy("year_month")
    )


def monthly_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month: revenue, distinct orders, distinct customers, mean order value."""
    clean = clean_lines(spark, tables_dir)
    grouped = (
        clean.where(F.col("year_month").isNotNull())
        .groupBy("year_month")
        .agg(
            F.sum("total_amount").cast("decimal(38,3)").alias("revenue"),
            F.count_distinct("invoice_no").alias("orders"),
            F.count_distinct("customer_id").alias("customers"),
        )
    )
    return grouped.withColumn("aov", safe_ratio(F.col("revenue"), F.col("orders"))).orderBy("year_month")


def weekday_hour_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue for every (weekday, hour) pair of the weekdays and hours that occur, 0 when empty."""
    clean = clean_lines(spark, tables_dir)
    cells = materialize(
        clean.where(F.col("day_of_week").isNotNull() & F.col("hour").isNotNull())
        .groupBy("day_of_week", "hour")
        .agg(F.sum("total_amount").alias("revenue"))
    )
    # At most 7 x 24 cells: the grid is built from the aggregate, not the lines.
    # The hours that occur (at most 24) become an array that each weekday expands.
    hours = cells.agg(F.array_sort(F.collect_set("hour"))).scalar()
    grid = cells.select("day_of_week").distinct().select("day_of_week", F.explode(hours).alias("hour"))
    return grid.join(F.broadcast(cells), ["day_of_week", "hour"], "left").select(
        "day_of_week",
        "hour",
        F.coalesce(F.col("revenue"), F.lit(0)).cast("decimal(38,3)").alias("revenue"),
    )


def country_stats_from_lines(clean: DataFrame) -> DataFrame:
    """Per country (exact text): revenue, distinct customers and distinct orders."""
    return clean.where(F.col("country").isNotNull()).groupBy("country").agg(
        F.sum("total_amount").cast("decimal(38,3)").alias("revenue"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("invoice_no").alias("orders"),
    )


def country_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country (exact text): revenue, distinct customers and orders, by revenue."""
    stats = country_stats_from_lines(clean_lines(spark, tables_dir))
    return stats.orderBy(F.col("revenue").desc(), "country")


def country_share(spark: SparkSession, tables_dir: str, n: int = 15) -> DataFrame:
    """Top countries by revenue with share of all revenue and revenue per customer (2 dp)."""
    stats = country_stats_from_lines(clean_lines(spark, tables_dir))
    # One row per country: the share's denominator is a window over that small table.
    with_total = stats.withColumn("_total", F.sum("revenue").over(Window.partitionBy()))
    top = with_total.orderBy(F.col("revenue").desc(), "country").limit(n)
    return top.select(
        "country",
        "revenue",
        "customers",
        round_half_even(safe_ratio(F.col("revenue") * F.lit(100), F.col("_total")), 2).alias("revenue_pct"),
        round_half_even(safe_ratio(F.col("revenue"), F.col("customers")), 2).alias("revenue_per_customer"),
    )


def top_countries_revenue(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The n countries with the most revenue."""
    clean = clean_lines(spark, tables_dir)
    revenue = (
        clean.where(F.col("country").isNotNull())
        .groupBy("country")
        .agg(F.sum("total_amount").cast("decimal(38,3)").alias("revenue"))
    )
    return _rank_top(revenue, [F.col("revenue").desc(), F.col("country")], n).select("rank", "country", "revenue")


def top_countries_lines(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The n countries with the most clean invoice lines."""
    clean = clean_lines(spark, tables_dir)
    lines = clean.where(F.col("country").isNotNull()).groupBy("country").agg(F.count(F.lit(1)).alias("lines"))
    return _rank_top(lines, [F.col("lines").desc(), F.col("country")], n).select("rank", "country", "lines")


def product_stats_from_lines(clean: DataFrame) -> DataFrame:
    """Per (stock code, description) with both present: revenue, units, orders, mean price."""
    return (
        clean.where(F.col("stock_code").isNotNull() & F.col("description").isNotNull())
        .groupBy("stock_code", "description")
        .agg(
            F.sum("total_amount").cast("decimal(38,3)").alias("revenue"),
            F.sum("quantity").cast("long").alias("quantity"),
            F.count_distinct("invoice_no").alias("orders"),
            F.avg(F.col("unit_price").cast("double")).alias("avg_price"),
        )
    )


def product_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (stock code, description): revenue, units, distinct orders, mean unit price."""
    return product_stats_from_lines(clean_lines(spark, tables_dir))


def product_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of product rows and how many earn more than 1,000."""
    stats = product_stats(spark, tables_dir)
    return stats.agg(
        F.count(F.lit(1)).alias("products"),
        F.count_if(F.col("revenue") > F.lit(1000)).alias("products_over_1000"),
    )


def top_products(spark: SparkSession, tables_dir: str, n: int = 20, label_chars: int = 40) -> DataFrame:
    """The n (code, description) pairs with the most revenue, with a shortened label."""
    stats = product_stats(spark, tables_dir)
    ranked = _rank_top(stats, [F.col("revenue").desc(), F.col("stock_code"), F.col("description")], n)
    return ranked.select(
        "rank",
        "stock_code",
        "description",
        F.substring("description", 1, label_chars).alias("label"),
        "revenue",
        "quantity",
        "orders",
    )


def _order_totals(clean: DataFrame) -> DataFrame:
    return (
        clean.where(F.col("invoice_no").isNotNull())
        .groupBy("invoice_no")
        .agg(F.sum("total_amount").alias("invoice_total"))
    )


def overview_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, customers, orders, mean order value and churn percentage."""
    clean = materialize(clean_lines(spark, tables_dir))
    avg_order = _order_totals(clean).agg(mean_double("invoice_total")).scalar()
    churn_pct = rfm.build_rfm_table(clean).agg(F.avg(F.col("churn").cast("double")) * F.lit(100.0)).scalar()
    return clean.agg(
        F.sum("total_amount").cast("decimal(38,3)").alias("total_revenue"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("invoice_no").alias("orders"),
    ).select("total_revenue", "customers", "orders", avg_order.alias("avg_order_value"), churn_pct.alias("churn_pct"))


def _arg_best(df: DataFrame, key: str, value: str) -> DataFrame:
    """The key with the greatest value, ties to the smallest key (one row)."""
    return df.agg(F.min_by(F.col(key), F.struct(-F.col(value), F.col(key))).alias(key))


def key_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows, customers, revenue, churn rate, largest segment, top country, best weekday."""
    clean = materialize(clean_lines(spark, tables_dir))
    customers = rfm.build_rfm_table(clean)
    churn_rate = customers.agg(F.avg(F.col("churn").cast("double"))).scalar()
    seg_sizes = customers.groupBy("segment").agg(F.count(F.lit(1)).alias("n"))
    largest_segment = _arg_best(seg_sizes, "segment", "n").scalar()
    countries = (
        clean.where(F.col("country").isNotNull()).groupBy("country").agg(F.sum("total_amount").alias("revenue"))
    )
    top_country = _arg_best(countries, "country", "revenue").scalar()
    days = (
        clean.where(F.col("day_of_week").isNotNull())
        .groupBy("day_of_week")
        .agg(F.sum("total_amount").alias("revenue"))
    )
    best_day = _arg_best(days, "day_of_week", "revenue").scalar()
    return clean.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum("total_amount").cast("decimal(38,3)").alias("total_revenue"),
    ).select(
        "total_rows",
        "customers",
        "total_revenue",
        churn_rate.alias("churn_rate"),
        largest_segment.alias("largest_segment"),
        top_country.alias("top_country"),
        weekday_name(best_day).alias("best_weekday"),
    )


MONTHLY_REVENUE_SQL = (
    with_ctes(CLEAN_LINES_CTE)
    + """
SELECT year_month, CAST(sum(total_amount) AS DECIMAL(38,3)) AS revenue
FROM clean_lines WHERE year_month IS NOT NULL GROUP BY year_month ORDER BY year_month
"""
)

MONTHLY_TRENDS_SQL = (
    with_ctes(CLEAN_LINES_CTE)
    + """
SELECT year_month, CAST(sum(total_amount) AS DECIMAL(38,3)) AS revenue,
       count(DISTINCT invoice_no) AS orders, count(DISTINCT customer_id) AS customers,
       CASE WHEN count(DISTINCT invoice_no) > 0
            THEN CAST(sum(total_amount) AS DOUBLE) / count(DISTINCT invoice_no) END AS aov
FROM clean_lines WHERE year_month IS NOT NULL GROUP BY year_month ORDER BY year_month
"""
)

WEEKDAY_HOUR_REVENUE_SQL = (
    with_ctes(CLEAN_LINES_CTE)
    + """
, cells AS (
    SELECT day_of_week, hour, sum(total_amount) AS revenue FROM clean_lines
    WHERE day_of_week IS NOT NULL AND hour IS NOT NULL GROUP BY day_of_week, hour
)
SELECT d.day_of_week, h.hour, CAST(coalesce(c.revenue, 0) AS DECIMAL(38,3)) AS revenue
FROM (SELECT DISTINCT day_of_week FROM cells) d
CROSS JOIN (SELECT DISTINCT hour FROM cells) h
LEFT JOIN cells c ON c.day_of_week = d.day_of_week AND c.hour = h.hour
"""
)

_COUNTRY_CTE = """
countries AS (
    SELECT country, CAST(sum(total_amount) AS DECIMAL(38,3)) AS revenue,
           count(DISTINCT customer_id) AS customers, count(DISTINCT invoice_no) AS orders
    FROM clean_lines WHERE country IS NOT NULL GROUP BY country
)"""

COUNTRY_STATS_SQL = with_ctes(CLEAN_LINES_CTE, _COUNTRY_CTE) + "\nSELECT * FROM countries ORDER BY revenue DESC, country"

COUNTRY_SHARE_SQL = (
    with_ctes(CLEAN_LINES_CTE, _COUNTRY_CTE)
    + """
SELECT country, revenue, customers,
       round_even(100.0 * CAST(revenue AS DOUBLE) / (SELECT CAST(sum(revenue) AS DOUBLE) FROM countries), 2) AS revenue_pct,
       round_even(CAST(revenue AS DOUBLE) / customers, 2) AS revenue_per_customer
FROM countries ORDER BY revenue DESC, country LIMIT 15
"""
)

TOP_COUNTRIES_REVENUE_SQL = (
    with_ctes(CLEAN_LINES_CTE, _COUNTRY_CTE)
    + """
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, country) AS INTEGER) AS rank, country, revenue
FROM countries ORDER BY revenue DESC, country LIMIT 10
"""
)

TOP_COUNTRIES_LINES_SQL = (
    with_ctes(CLEAN_LINES_CTE)
    + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, country) AS INTEGER) AS rank, country, count(*) AS lines
FROM clean_lines WHERE country IS NOT NULL GROUP BY country ORDER BY count(*) DESC, country LIMIT 10
"""
)

_PRODUCT_CTE = """
products AS (
    SELECT stock_code, description, CAST(sum(total_amount) AS DECIMAL(38,3)) AS revenue,
           sum(quantity) AS quantity, count(DISTINCT invoice_no) AS orders,
           avg(CAST(unit_price AS DOUBLE)) AS avg_price
    FROM clean_lines WHERE stock_code IS NOT NULL AND description IS NOT NULL
    GROUP BY stock_code, description
)"""

PRODUCT_STATS_SQL = with_ctes(CLEAN_LINES_CTE, _PRODUCT_CTE) + "\nSELECT * FROM products"

PRODUCT_COUNTS_SQL = (
    with_ctes(CLEAN_LINES_CTE, _PRODUCT_CTE)
    + "\nSELECT count(*) AS products, count(*) FILTER (WHERE revenue > 1000) AS products_over_1000 FROM products"
)

TOP_PRODUCTS_SQL = (
    with_ctes(CLEAN_LINES_CTE, _PRODUCT_CTE)
    + """
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, stock_code, description) AS INTEGER) AS rank,
       stock_code, description, substring(description, 1, 40) AS label, revenue, quantity, orders
FROM products ORDER BY revenue DESC, stock_code, description LIMIT 20
"""
)

OVERVIEW_KPIS_SQL = (
    with_ctes(RFM_CTES)
    + """
SELECT CAST(sum(total_amount) AS DECIMAL(38,3)) AS total_revenue,
       count(DISTINCT customer_id) AS customers,
       count(DISTINCT invoice_no) AS orders,
       (SELECT avg(CAST(t AS DOUBLE)) FROM (SELECT sum(total_amount) AS t FROM clean_lines
                                           WHERE invoice_no IS NOT NULL GROUP BY invoice_no)) AS avg_order_value,
       (SELECT 100.0 * avg(churn) FROM rfm) AS churn_pct
FROM clean_lines
"""
)

KEY_FINDINGS_SQL = (
    with_ctes(RFM_CTES)
    + """
SELECT count(*) AS total_rows,
       count(DISTINCT customer_id) AS customers,
       CAST(sum(total_amount) AS DECIMAL(38,3)) AS total_revenue,
       (SELECT avg(churn) FROM rfm) AS churn_rate,
       (SELECT segment FROM rfm GROUP BY segment ORDER BY count(*) DESC, segment LIMIT 1) AS largest_segment,
       (SELECT country FROM clean_lines WHERE country IS NOT NULL GROUP BY country
        ORDER BY sum(total_amount) DESC, country LIMIT 1) AS top_country,
       (SELECT ['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'][day_of_week + 1]
        FROM clean_lines WHERE day_of_week IS NOT NULL GROUP BY day_of_week
        ORDER BY sum(total_amount) DESC, day_of_week LIMIT 1) AS best_weekday
FROM clean_lines
"""
)
