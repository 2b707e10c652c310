"""Scoring what-if customers on fixed scales, without a customer population.

A scenario gives recency (days), frequency (orders) and monetary value. Scores
use fixed cut points instead of population quantiles: recency in 73-day steps,
frequency in steps of 5 orders and monetary value in steps of 500, each clamped
to 1..5. Rows with a missing or out-of-range input are flagged and not scored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.tables import scenarios

# Accepted input ranges, bounds included.
RECENCY_RANGE = (1, 365)
FREQUENCY_RANGE = (1, 100)
MONETARY_RANGE = (10, 20000)
# Fixed scale steps: days per recency step, orders per frequency step, money per monetary step.
RECENCY_STEP = 73
FREQUENCY_STEP = 5
MONETARY_STEP = 500


def _clamp(c: Column, lo: int = 1, hi: int = 5) -> Column:
    return F.least(F.greatest(c, F.lit(lo)), F.lit(hi))


def is_valid_scenario() -> Column:
    """All three inputs present and within their ranges."""
    return F.coalesce(
        F.col("recency").between(*RECENCY_RANGE)
        & F.col("frequency").between(*FREQUENCY_RANGE)
        & F.col("monetary").between(*MONETARY_RANGE),
        F.lit(False),
    )


def fixed_scale_scores(df: DataFrame) -> DataFrame:
    """Add valid, the three scores, rfm_score and log features for scenario rows."""
    valid = is_valid_scenario()
    r = (F.lit(5) - F.least(F.lit(4), F.floor(F.col("recency") / F.lit(RECENCY_STEP)))).cast("int")
    f = _clamp(F.floor(F.col("frequency") / F.lit(FREQUENCY_STEP))).cast("int")
    m = _clamp(F.floor(F.col("monetary") / F.lit(MONETARY_STEP))).cast("int")
    out = df.withColumn("valid", valid)
    out = out.withColumn("r_score", F.when(valid, r)).withColumn("f_score", F.when(valid, f))
    out = out.withColumn("m_score", F.when(valid, m))
    out = out.withColumn(
        "rfm_score", (F.col("r_score") + F.col("f_score") + F.col("m_score")).cast("double") / F.lit(3.0)
    )
    for c in ["recency", "frequency", "monetary"]:
        out = out.withColumn(f"log_{c}", F.when(valid, F.log1p(F.col(c).cast("double"))))
    return out


def scenario_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fixed-scale scores for every scenario; invalid rows have null scores."""
    scored = fixed_scale_scores(scenarios(spark, tables_dir))
    return scored.select(
        "scenario_id",
        "valid",
        "recency",
        "frequency",
        F.col("monetary").cast("double").alias("monetary"),
        "r_score",
        "f_score",
        "m_score",
        "rfm_score",
        "log_recency",
        "log_frequency",
        "log_monetary",
    )


SCENARIO_SCORES_SQL = """
WITH s AS (
    SELECT *, coalesce(recency BETWEEN 1 AND 365 AND frequency BETWEEN 1 AND 100
                       AND monetary BETWEEN 10 AND 20000, false) AS valid
    FROM scenarios
), sc AS (
    SELECT *,
           CASE WHEN valid THEN CAST(5 - least(4, floor(recency / 73)) AS INTEGER) END AS r_score,
           CASE WHEN valid THEN CAST(least(greatest(floor(frequency / 5), 1), 5) AS INTEGER) END AS f_score,
           CASE WHEN valid THEN CAST(least(greatest(floor(monetary / 500), 1), 5) AS INTEGER) END AS m_score
    FROM s
)
SELECT scenario_id, valid, recency, frequency, CAST(monetary AS DOUBLE) AS monetary, r_score, f_score, m_score,
       (r_score + f_score + m_score) / 3.0 AS rfm_score,
       CASE WHEN valid THEN ln(1 + recency) END AS log_recency,
       CASE WHEN valid THEN ln(1 + frequency) END AS log_frequency,
       CASE WHEN valid THEN ln(1 + CAST(monetary AS DOUBLE)) END AS log_monetary
FROM sc
"""
