"""Statistical profiles of clean lines, customers and the customer table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import profiles, rfm
from tillroll.operators.quantiles import exact_quantiles, quantile_column_name
from tillroll.plans._sql import CLEAN_LINES_CTE, RFM_CTES, with_ctes
from tillroll.plans.cleaning import clean_lines
from tillroll.plans.customers import _CUSTOMER_STATS_CTE, customer_stats_from_lines
from tillroll.session import materialize

LINE_COLUMNS = ["quantity", "unit_price", "total_amount"]
CUSTOMER_COLUMNS = ["total_orders", "total_revenue", "total_items", "avg_basket", "lifetime_days"]
CORRELATION_COLUMNS = ["recency", "frequency", "monetary", "r_score", "f_score", "m_score", "rfm_score", "churn"]
LOG_COLUMNS = ["log_recency", "log_frequency", "log_monetary"]

# Plot ranges kept before histogramming line columns (bounds included).
LINE_HISTOGRAM_RANGES = {"quantity": (0, 200), "unit_price": (0, 50), "total_amount": (0, 500)}
LINE_HISTOGRAM_COLUMNS = ["quantity", "unit_price", "total_amount", "hour", "day_of_week"]
RFM_HISTOGRAM_COLUMNS = ["recency", "frequency", "monetary", "log_recency", "log_frequency", "log_monetary"]
CUSTOMER_HISTOGRAM_COLUMNS = ["total_orders", "total_revenue", "avg_basket", "lifetime_days"]
AVG_BASKET_RANGE = (0, 500)


def _columns(names: list[str]) -> dict:
    return {c: F.col(c) for c in names}


def describe_line_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, std, min, quartiles and max of quantity, price and line amount."""
    long = materialize(profiles.long_values(clean_lines(spark, tables_dir), _columns(LINE_COLUMNS)))
    return profiles.describe(long)


def describe_customer_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same statistics for per-customer orders, revenue, items, basket and lifetime."""
    stats = customer_stats_from_lines(clean_lines(spark, tables_dir))
    return profiles.describe(materialize(profiles.long_values(stats, _columns(CUSTOMER_COLUMNS))))


def line_histograms(spark: SparkSession, tables_dir: str, bins: int = 50) -> DataFrame:
    """Equal-width histograms of five line columns after plot-range filters."""
    keep = {name: F.col(name).between(lo, hi) for name, (lo, hi) in LINE_HISTOGRAM_RANGES.items()}
    long = profiles.long_values(clean_lines(spark, tables_dir), _columns(LINE_HISTOGRAM_COLUMNS), keep)
    return profiles.histograms(materialize(long), bins)


def rfm_histograms(spark: SparkSession, tables_dir: str, bins: int = 50, trim: float = 0.99) -> DataFrame:
    """Histograms of recency, frequency, monetary (below its p99) and the log columns."""
    table = rfm.build_rfm_table(clean_lines(spark, tables_dir))
    cut = exact_quantiles(table, "monetary", [trim]).select(quantile_column_name(trim)).scalar()
    keep = {"monetary": F.col("monetary").cast("double") < cut}
    long = profiles.long_values(table, _columns(RFM_HISTOGRAM_COLUMNS), keep)
    return profiles.histograms(materialize(long), bins)


def customer_histograms(spark: SparkSession, tables_dir: str, bins: int = 60) -> DataFrame:
    """Histograms of per-customer orders, revenue, mean basket (0 to 500) and lifetime."""
    stats = customer_stats_from_lines(clean_lines(spark, tables_dir))
    keep = {"avg_basket": F.col("avg_basket").between(*AVG_BASKET_RANGE)}
    long = profiles.long_values(stats, _columns(CUSTOMER_HISTOGRAM_COLUMNS), keep)
    return profiles.histograms(materialize(long), bins)


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlations among RFM values, scores and churn (64 ordered pairs)."""
    table = rfm.build_rfm_table(clean_lines(spark, tables_dir))
    return profiles.correlation_matrix(table, CORRELATION_COLUMNS)


def box_stats_by_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot statistics of the log features for active and churned customers."""
    table = rfm.build_rfm_table(clean_lines(spark, tables_dir)).withColumn(
        "status", F.when(F.col("churn") == 1, F.lit("Churned")).otherwise(F.lit("Active"))
    )
    long = table.select(
        "status",
        F.inline(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in LOG_COLUMNS])
        ),
    ).where(F.col("value").isNotNull())
    return profiles.box_stats(materialize(long), ["status"])


def _long_sql(source: str, columns: list[str], keep: dict[str, str] | None = None) -> str:
    keep = keep or {}
    parts = []
    for c in columns:
        cond = f" AND ({keep[c]})" if c in keep else ""
        parts.append(
            f"SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS value FROM {source} WHERE {c} IS NOT NULL{cond}"
        )
    return "long AS (\n" + "\nUNION ALL\n".join(parts) + "\n)"


def _describe_sql(ctes: list[str], source: str, columns: list[str]) -> str:
    return (
        with_ctes(*ctes, _long_sql(source, columns))
        + """
SELECT column_name, count(*) AS count, round_even(avg(value), 2) AS mean,
       round_even(stddev_samp(value), 2) AS std, round_even(min(value), 2) AS min,
       round_even(quantile_cont(value, 0.25), 2) AS p25, round_even(quantile_cont(value, 0.5), 2) AS p50,
       round_even(quantile_cont(value, 0.75), 2) AS p75, round_even(max(value), 2) AS max
FROM long GROUP BY column_name
"""
    )


def _histogram_sql(ctes: list[str], source: str, columns: list[str], keep: dict[str, str], bins: int) -> str:
    guess = "floor((l.value - s.lo) / ((s.hi - s.lo) / {b}))".format(b=float(bins))
    w = f"((s.hi - s.lo) / {float(bins)})"
    bin_expr = (
        f"least(greatest(CASE WHEN l.value < s.lo + {guess} * {w} THEN {guess} - 1 "
        f"WHEN l.value >= s.lo + ({guess} + 1) * {w} THEN {guess} + 1 ELSE {guess} END, 0), {bins - 1})"
    )
    return (
        with_ctes(*ctes, _long_sql(source, columns, keep))
        + f""",
st AS (
    SELECT column_name, avg(value) AS mean, quantile_cont(value, 0.5) AS median,
           CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
           CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi
    FROM long GROUP BY column_name
),
b AS (SELECT l.column_name, {bin_expr} AS bin FROM long l JOIN st s USING (column_name)),
c AS (SELECT column_name, bin, count(*) AS n FROM b GROUP BY column_name, bin)
SELECT s.column_name, CAST(g.bin AS INTEGER) AS bin,
       s.lo + g.bin * ((s.hi - s.lo) / {float(bins)}) AS lo,
       s.lo + (g.bin + 1) * ((s.hi - s.lo) / {float(bins)}) AS hi,
       coalesce(c.n, 0) AS count, s.mean, s.median
FROM st s CROSS JOIN range({bins}) g(bin)
LEFT JOIN c ON c.column_name = s.column_name AND c.bin = g.bin
"""
    )


DESCRIBE_LINE_COLUMNS_SQL = _describe_sql([CLEAN_LINES_CTE], "clean_lines", LINE_COLUMNS)

DESCRIBE_CUSTOMER_COLUMNS_SQL = _describe_sql([CLEAN_LINES_CTE, _CUSTOMER_STATS_CTE], "stats", CUSTOMER_COLUMNS)

LINE_HISTOGRAMS_SQL = _histogram_sql(
    [CLEAN_LINES_CTE],
    "clean_lines",
    LINE_HISTOGRAM_COLUMNS,
    {name: f"{name} BETWEEN {lo} AND {hi}" for name, (lo, hi) in LINE_HISTOGRAM_RANGES.items()},
    50,
)

RFM_HISTOGRAMS_SQL = _histogram_sql(
    [RFM_CTES],
    "rfm",
    RFM_HISTOGRAM_COLUMNS,
    {"monetary": "CAST(monetary AS DOUBLE) < (SELECT quantile_cont(CAST(monetary AS DOUBLE), 0.99) FROM rfm)"},
    50,
)

CUSTOMER_HISTOGRAMS_SQL = _histogram_sql(
    [CLEAN_LINES_CTE, _CUSTOMER_STATS_CTE],
    "stats",
    CUSTOMER_HISTOGRAM_COLUMNS,
    {"avg_basket": "avg_basket BETWEEN 0 AND 500"},
    60,
)

CORRELATION_MATRIX_SQL = (
    with_ctes(RFM_CTES)
    + "\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{a}' AS col_a, '{b}' AS col_b, CASE WHEN var_pop({a}) > 0 AND var_pop({b}) > 0 THEN "
        + ("1.0" if a == b else f"covar_pop({a}, {b}) / sqrt(var_pop({a}) * var_pop({b}))")
        + " END AS corr FROM rfm"
        for a in CORRELATION_COLUMNS
        for b in CORRELATION_COLUMNS
    )
)

BOX_STATS_BY_CHURN_SQL = (
    with_ctes(RFM_CTES)
    + """,
long AS (
    SELECT CASE WHEN churn = 1 THEN 'Churned' ELSE 'Active' END AS status, column_name, value
    FROM (
        SELECT churn, 'log_recency' AS column_name, log_recency AS value FROM rfm
        UNION ALL SELECT churn, 'log_frequency', log_frequency FROM rfm
        UNION ALL SELECT churn, 'log_monetary', log_monetary FROM rfm
    ) WHERE value IS NOT NULL
),
q AS (
    SELECT status, column_name, count(*) AS n, quantile_cont(value, 0.25) AS q1,
           quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
    FROM long GROUP BY status, column_name
),
w AS (
    SELECT q.*, q3 - q1 AS iqr,
           (SELECT min(value) FROM long l WHERE l.status = q.status AND l.column_name = q.column_name
              AND value >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
           (SELECT max(value) FROM long l WHERE l.status = q.status AND l.column_name = q.column_name
              AND value <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker
    FROM q
)
SELECT status, column_name, n, q1, median, q3, lower_whisker, upper_whisker,
       (SELECT count(*) FROM long l WHERE l.status = w.status AND l.column_name = w.column_name
          AND (value < w.lower_whisker OR value > w.upper_whisker)) AS outliers
FROM w
"""
)
