"""Jobs on what is bought together: product pairs and offers to customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import baskets
from tillroll.plans._sql import CLEAN_LINES_CTE, with_ctes
from tillroll.plans.cleaning import clean_lines
from tillroll.session import materialize


def product_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products that at least 0.1% of orders hold together, and how much more often than by chance."""
    return baskets.product_pairs(clean_lines(spark, tables_dir))


def cross_sell_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each customer, five products not yet bought that go best with those they bought."""
    sold = materialize(clean_lines(spark, tables_dir).select("customer_id", "invoice_no", "stock_code").distinct())
    return baskets.cross_sell_offers(sold, baskets.product_pairs(sold))


_PAIRS_CTES = (
    CLEAN_LINES_CTE
    + """,
held AS (SELECT DISTINCT invoice_no, stock_code FROM clean_lines WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL),
total AS (SELECT count(DISTINCT invoice_no) AS n FROM held),
product AS (SELECT stock_code, count(*) AS orders FROM held GROUP BY stock_code),
pairs AS (
    SELECT p.*, a.orders AS orders_a, b.orders AS orders_b, p.orders * n / (a.orders * b.orders) AS lift
    FROM (SELECT a.stock_code AS stock_code_a, b.stock_code AS stock_code_b, count(*) AS orders
          FROM held a JOIN held b ON a.invoice_no = b.invoice_no AND a.stock_code < b.stock_code
          GROUP BY a.stock_code, b.stock_code) p
    JOIN product a ON a.stock_code = stock_code_a JOIN product b ON b.stock_code = stock_code_b, total
    WHERE p.orders * 1000 >= n
)"""
)

PRODUCT_PAIRS_SQL = with_ctes(_PAIRS_CTES) + "\nSELECT * FROM pairs"

CROSS_SELL_OFFERS_SQL = (
    with_ctes(_PAIRS_CTES)
    + """,
bought AS (SELECT DISTINCT customer_id, stock_code FROM clean_lines WHERE stock_code IS NOT NULL),
goes_with AS (
    SELECT stock_code_a AS q, stock_code_b AS stock_code, orders / orders_a AS score FROM pairs
    UNION ALL SELECT stock_code_b, stock_code_a, orders / orders_b FROM pairs
),
candidates AS (
    SELECT customer_id, g.stock_code, max(score) AS score
    FROM bought b JOIN goes_with g ON g.q = b.stock_code
    WHERE NOT EXISTS (SELECT 1 FROM bought o WHERE o.customer_id = b.customer_id AND o.stock_code = g.stock_code)
    GROUP BY customer_id, g.stock_code
)
SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, stock_code) AS INTEGER) AS rank,
       stock_code, score
FROM candidates
QUALIFY rank <= 5
"""
)
