"""Jobs on customers over time: monthly snapshots, moves between segments, forecasts and their test."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import forecasts, history
from tillroll.operators.cleaning import filter_lines
from tillroll.operators.metrics import auc_and_ap
from tillroll.plans._sql import CLEAN_LINES_CTE, SEGMENT_CASE, with_ctes
from tillroll.plans.cleaning import clean_lines
from tillroll.session import materialize, new_output_dir
from tillroll.sources.tables import invoice_lines

log = logging.getLogger(__name__)


def customer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer at every month start, with what they bought in the following 90 days."""
    return history.customer_history(clean_lines(spark, tables_dir))


def segment_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many customers move from each segment to each other one, month by month."""
    return history.segment_moves(customer_history(spark, tables_dir))


def purchase_rhythm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each customer has been silent, beside their own usual gaps between purchases."""
    return history.purchase_rhythm(filter_lines(invoice_lines(spark, tables_dir)))


def churn_backtest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Predict who buys nothing for 90 days from earlier months only, beside what happened.

    Writes the fitted model, the predictions, and ROC-AUC and average precision as a table.
    """
    out = new_output_dir(spark, "churn_backtest", out_dir)
    past, test = forecasts.past_and_test(materialize(customer_history(spark, tables_dir)))
    model = forecasts.fit_churn(past)
    model.write().save(f"{out}/model")
    scored = forecasts.churn_probability(model, test).select("snapshot", "customer_id", "churned", "churn_prob")
    scored.write.parquet(f"{out}/predictions")
    written = spark.read.parquet(f"{out}/predictions")
    auc_and_ap(written, "churn_prob", "churned").write.parquet(f"{out}/evaluation")
    log.info("churn backtest: %s", spark.read.parquet(f"{out}/evaluation").first())
    return written


def customer_value_forecast(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Predict each customer's revenue over 90 days from earlier months only, beside the actual one.

    Writes the fitted model and the forecast.
    """
    out = new_output_dir(spark, "customer_value_forecast", out_dir)
    past, test = forecasts.past_and_test(materialize(customer_history(spark, tables_dir)))
    model = forecasts.fit_revenue(past)
    model.write().save(f"{out}/model")
    forecast = forecasts.predicted_revenue(model, test)
    forecast.select("snapshot", "customer_id", "next_revenue", "predicted_revenue").write.parquet(f"{out}/forecast")
    return spark.read.parquet(f"{out}/forecast")


_HISTORY_CTES = (
    CLEAN_LINES_CTE
    + """,
dated AS (SELECT * FROM clean_lines WHERE invoice_date IS NOT NULL),
months AS (SELECT DISTINCT CAST(date_trunc('month', invoice_date) AS DATE) AS snapshot FROM dated),
past AS (
    SELECT snapshot, customer_id,
           CAST(floor(epoch_us(CAST(snapshot AS TIMESTAMP) - max(invoice_date)) / 86400000000.0) AS BIGINT) AS recency,
           count(DISTINCT invoice_no) AS frequency,
           CAST(sum(total_amount) AS DECIMAL(38,3)) AS monetary
    FROM months JOIN dated ON invoice_date < snapshot
    GROUP BY snapshot, customer_id
),
ahead AS (
    SELECT snapshot, customer_id, CAST(sum(total_amount) AS DECIMAL(38,3)) AS next_revenue
    FROM months JOIN dated ON invoice_date >= snapshot AND invoice_date < snapshot + INTERVAL 90 DAY
    GROUP BY snapshot, customer_id
),
edges AS (
    SELECT snapshot, quantile_cont(recency, [0.2, 0.4, 0.6, 0.8]) AS e, count(*) AS n FROM past GROUP BY snapshot
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY snapshot ORDER BY frequency, customer_id) AS f_pos,
           row_number() OVER (PARTITION BY snapshot ORDER BY monetary, customer_id) AS m_pos
    FROM past JOIN edges USING (snapshot)
),
scored AS (
    SELECT *, CAST(5 - ((e[1] < recency)::INT + (e[2] < recency)::INT + (e[3] < recency)::INT
                        + (e[4] < recency)::INT) AS INTEGER) AS r_score,
           CAST(CASE WHEN n <= 1 THEN 1 ELSE greatest(1, ((f_pos - 1) * 5 + n - 2) // (n - 1)) END AS INTEGER) AS f_score,
           CAST(CASE WHEN n <= 1 THEN 1 ELSE greatest(1, ((m_pos - 1) * 5 + n - 2) // (n - 1)) END AS INTEGER) AS m_score
    FROM ranked
),
history AS (
    SELECT snapshot, customer_id, recency, frequency, monetary, r_score, f_score, m_score,
           (r_score + f_score + m_score) / 3.0 AS rfm_score,
           """
    + SEGMENT_CASE
    + """ AS segment,
           CASE WHEN snapshot + INTERVAL 90 DAY <= (SELECT max(invoice_date) FROM dated)
                THEN coalesce(next_revenue, 0) END AS next_revenue,
           CASE WHEN snapshot + INTERVAL 90 DAY <= (SELECT max(invoice_date) FROM dated)
                THEN CAST(next_revenue IS NULL AS INTEGER) END AS churned
    FROM scored LEFT JOIN ahead USING (snapshot, customer_id)
)"""
)

CUSTOMER_HISTORY_SQL = with_ctes(_HISTORY_CTES) + "\nSELECT * FROM history"

SEGMENT_MOVES_SQL = (
    with_ctes(_HISTORY_CTES)
    + """
SELECT snapshot, from_segment, to_segment, count(*) AS customers,
       count(*) / sum(count(*)) OVER (PARTITION BY snapshot, from_segment) AS share
FROM (SELECT snapshot, segment AS to_segment,
             coalesce(lag(segment) OVER (PARTITION BY customer_id ORDER BY snapshot), 'New') AS from_segment
      FROM history)
GROUP BY snapshot, from_segment, to_segment
"""
)

PURCHASE_RHYTHM_SQL = (
    with_ctes(CLEAN_LINES_CTE)
    + """,
days AS (SELECT DISTINCT customer_id, CAST(invoice_date AS DATE) AS day FROM clean_lines WHERE invoice_date IS NOT NULL),
gaps AS (SELECT *, day - lag(day) OVER (PARTITION BY customer_id ORDER BY day) AS gap FROM days),
latest AS (SELECT customer_id, max(day) AS last_purchase, (SELECT max(day) FROM days) - max(day) AS silent_days FROM days GROUP BY customer_id)
SELECT customer_id, last_purchase, count(gap) AS gaps, median(gap) AS median_gap, CAST(silent_days AS INTEGER) AS silent_days,
       avg(CAST(gap < silent_days AS INTEGER)) AS shorter_share
FROM gaps JOIN latest USING (customer_id)
GROUP BY customer_id, last_purchase, silent_days
HAVING count(gap) > 0
"""
)
