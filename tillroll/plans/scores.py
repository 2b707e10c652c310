"""Jobs on stored churn probabilities: risk bands, enrichment and evaluation.

The latest score per customer is a grouped ``max_by`` over scoring time (a
partial aggregation); rows equal in customer and time are copies, so the pick
is deterministic. Evaluation joins those scores to the customer table, whose
churn flag is the label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.binning import unit_interval_bin
from tillroll.functions.risk import RISK_BANDS, churn_prediction, risk_label
from tillroll.operators import metrics
from tillroll.operators.rfm import build_rfm_table
from tillroll.plans._sql import LATEST_SCORES_CTE, RFM_CTES, with_ctes
from tillroll.plans.cleaning import clean_lines
from tillroll.session import materialize
from tillroll.sources.tables import churn_scores

PROBABILITY_BINS = 40


def latest_scores_from(scores: DataFrame) -> DataFrame:
    """Per customer, the non-null probability with the latest scoring time."""
    return (
        scores.where(F.col("churn_prob").isNotNull() & F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.max_by("churn_prob", F.struct("scored_at", "churn_prob")).alias("churn_prob"))
    )


def latest_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest stored probability per customer."""
    return latest_scores_from(churn_scores(spark, tables_dir))


def with_risk(scores: DataFrame, prob: str = "churn_prob") -> DataFrame:
    """Add churn_prediction (p >= 0.5) and risk_label."""
    return scores.withColumn("churn_prediction", churn_prediction(F.col(prob))).withColumn(
        "risk_label", risk_label(F.col(prob))
    )


def risk_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest probability per customer with its 0/1 prediction and risk band."""
    return with_risk(latest_scores(spark, tables_dir)).select(
        "customer_id", "churn_prob", "churn_prediction", "risk_label"
    )


def enrich_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risk bands left-joined to recency, frequency, monetary value and segment."""
    customers = build_rfm_table(clean_lines(spark, tables_dir)).select(
        "customer_id", "recency", "frequency", "monetary", "segment"
    )
    return risk_bands(spark, tables_dir).join(customers, "customer_id", "left")


def risk_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers per risk band, all three bands listed."""
    counts = risk_bands(spark, tables_dir).agg(
        *[F.count_if(F.col("risk_label") == F.lit(b)).alias(f"_b{i}") for i, b in enumerate(RISK_BANDS)]
    )
    return counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(i + 1).cast("int").alias("band_order"),
                        F.lit(b).alias("risk_label"),
                        F.col(f"_b{i}").cast("long").alias("customers"),
                    )
                    for i, b in enumerate(RISK_BANDS)
                ]
            )
        )
    )


def top_high_risk(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The n high-risk customers with the highest probability, with RFM values."""
    order = [F.col("churn_prob").desc(), F.col("customer_id")]
    top = enrich_scores(spark, tables_dir).where(F.col("risk_label") == F.lit(RISK_BANDS[2])).orderBy(*order).limit(n)
    # The window runs over at most n rows.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "customer_id",
        "churn_prob",
        "recency",
        "frequency",
        "monetary",
        "segment",
    )


def evaluation_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(customer_id, score, label): latest scores joined to the customer table's churn flag."""
    customers = build_rfm_table(clean_lines(spark, tables_dir)).select("customer_id", F.col("churn").alias("label"))
    return latest_scores(spark, tables_dir).join(customers, "customer_id").select(
        "customer_id", F.col("churn_prob").alias("score"), "label"
    )


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ROC-AUC (4 dp) of stored probabilities against the churn label."""
    summary = metrics.auc_and_ap(evaluation_set(spark, tables_dir))
    return summary.select(metrics.rounded("roc_auc"), "positives", "negatives")


def average_precision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Step-wise average precision (4 dp) of stored probabilities."""
    return metrics.auc_and_ap(evaluation_set(spark, tables_dir)).select(metrics.rounded("average_precision"))


def roc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC points: the origin, then one per distinct probability, descending."""
    return metrics.roc_curve(evaluation_set(spark, tables_dir))


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of actual against predicted churn at the 0.5 cut (four rows)."""
    return metrics.confusion_matrix(metrics.confusion_counts(evaluation_set(spark, tables_dir)))


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support, with accuracy and averages."""
    return metrics.classification_report(metrics.confusion_counts(evaluation_set(spark, tables_dir)))


def evaluate_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: size, positives, ROC-AUC, average precision, accuracy, confusion counts."""
    scored = materialize(evaluation_set(spark, tables_dir))
    summary = metrics.auc_and_ap(scored)
    counts = metrics.confusion_counts(scored)
    auc = summary.select(metrics.rounded("roc_auc")).scalar()
    ap = summary.select(metrics.rounded("average_precision")).scalar()
    return counts.select(
        (F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")).cast("long").alias("rows"),
        (F.col("fn") + F.col("tp")).cast("long").alias("positives"),
        auc.alias("roc_auc"),
        ap.alias("average_precision"),
        F.try_divide(
            (F.col("tn") + F.col("tp")).cast("double"),
            (F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")).cast("double"),
        ).alias("accuracy"),
        F.col("tn").cast("long").alias("tn"),
        F.col("fp").cast("long").alias("fp"),
        F.col("fn").cast("long").alias("fn"),
        F.col("tp").cast("long").alias("tp"),
    )


def probability_histogram_of(scores: DataFrame, prob: str = "churn_prob", bins: int = PROBABILITY_BINS) -> DataFrame:
    """Counts of probabilities in equal bins on [0, 1]; 1.0 falls in the last bin."""
    binned = scores.select(unit_interval_bin(F.col(prob), bins).alias("bin"))
    counts = binned.where(F.col("bin").isNotNull()).groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    grid = scores.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
    return grid.join(F.broadcast(counts), "bin", "left").select(
        "bin",
        (F.col("bin").cast("double") / F.lit(float(bins))).alias("lo"),
        ((F.col("bin") + F.lit(1)).cast("double") / F.lit(float(bins))).alias("hi"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )


def probability_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest stored probabilities in 40 equal bins on the unit interval."""
    return probability_histogram_of(latest_scores(spark, tables_dir))


_EVAL_CTE = """
eval AS (SELECT l.customer_id, l.churn_prob AS score, r.churn AS label
         FROM latest l JOIN rfm r USING (customer_id)),
thr AS (
    SELECT score AS threshold, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
    FROM eval GROUP BY score
),
run AS (
    SELECT *, sum(pos) OVER w AS cum_pos, sum(neg) OVER w AS cum_neg, row_number() OVER w AS point_no
    FROM thr WINDOW w AS (ORDER BY threshold DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
tot AS (SELECT sum(pos) AS P, sum(neg) AS N FROM thr),
conf AS (
    SELECT count(*) FILTER (WHERE label = 0 AND score < 0.5) AS tn,
           count(*) FILTER (WHERE label = 0 AND score >= 0.5) AS fp,
           count(*) FILTER (WHERE label = 1 AND score < 0.5) AS fn,
           count(*) FILTER (WHERE label = 1 AND score >= 0.5) AS tp
    FROM eval
)"""

_EVAL = with_ctes(RFM_CTES, LATEST_SCORES_CTE, _EVAL_CTE)

_RISK_CTE = """
bands AS (
    SELECT customer_id, churn_prob, CAST(churn_prob >= 0.5 AS INTEGER) AS churn_prediction,
           CASE WHEN round_even(churn_prob * 10000, 0) / 10000 <= 0.30 THEN 'Low Risk'
                WHEN round_even(churn_prob * 10000, 0) / 10000 <= 0.60 THEN 'Medium Risk'
                ELSE 'High Risk' END AS risk_label
    FROM latest
)"""

RISK_BANDS_SQL = with_ctes(LATEST_SCORES_CTE, _RISK_CTE) + "\nSELECT * FROM bands"

ENRICH_SCORES_SQL = (
    with_ctes(RFM_CTES, LATEST_SCORES_CTE, _RISK_CTE)
    + """
SELECT b.*, r.recency, r.frequency, r.monetary, r.segment FROM bands b LEFT JOIN rfm r USING (customer_id)
"""
)

RISK_DISTRIBUTION_SQL = (
    with_ctes(LATEST_SCORES_CTE, _RISK_CTE)
    + """
SELECT o.band_order, o.risk_label, count(b.customer_id) AS customers
FROM (VALUES (1, 'Low Risk'), (2, 'Medium Risk'), (3, 'High Risk')) o(band_order, risk_label)
LEFT JOIN bands b USING (risk_label)
GROUP BY o.band_order, o.risk_label
"""
)

TOP_HIGH_RISK_SQL = (
    with_ctes(RFM_CTES, LATEST_SCORES_CTE, _RISK_CTE)
    + """
SELECT CAST(row_number() OVER (ORDER BY b.churn_prob DESC, b.customer_id) AS INTEGER) AS rank,
       b.customer_id, b.churn_prob, r.recency, r.frequency, r.monetary, r.segment
FROM bands b LEFT JOIN rfm r USING (customer_id)
WHERE b.risk_label = 'High Risk'
ORDER BY b.churn_prob DESC, b.customer_id LIMIT 20
"""
)

_AUC_EXPR = """CASE WHEN (SELECT P FROM tot) > 0 AND (SELECT N FROM tot) > 0 THEN round_even(
    (SELECT sum(pos * (2 * ((SELECT N FROM tot) - cum_neg) + neg)) FROM run)
    / (2.0 * (SELECT P FROM tot) * (SELECT N FROM tot)), 4) END"""

_AP_EXPR = """CASE WHEN (SELECT P FROM tot) > 0 THEN round_even(
    (SELECT sum(pos * cum_pos / (cum_pos + cum_neg)) FROM run) / (SELECT P FROM tot), 4) END"""

ROC_AUC_SQL = _EVAL + f"\nSELECT {_AUC_EXPR} AS roc_auc, (SELECT P FROM tot) AS positives, (SELECT N FROM tot) AS negatives"

AVERAGE_PRECISION_SQL = _EVAL + f"\nSELECT {_AP_EXPR} AS average_precision"

ROC_CURVE_SQL = (
    _EVAL
    + """
SELECT 0 AS point_no, NULL::DOUBLE AS threshold, 0.0 AS fpr, 0.0 AS tpr
UNION ALL
SELECT CAST(point_no AS INTEGER), threshold,
       CASE WHEN (SELECT N FROM tot) > 0 THEN cum_neg / (SELECT N FROM tot) END,
       CASE WHEN (SELECT P FROM tot) > 0 THEN cum_pos / (SELECT P FROM tot) END
FROM run
"""
)

CONFUSION_MATRIX_SQL = (
    _EVAL
    + """
SELECT 0 AS actual, 0 AS predicted, tn AS rows FROM conf
UNION ALL SELECT 0, 1, fp FROM conf
UNION ALL SELECT 1, 0, fn FROM conf
UNION ALL SELECT 1, 1, tp FROM conf
"""
)

CLASSIFICATION_REPORT_SQL = (
    _EVAL
    + """
, cls AS (
    SELECT CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS p1,
           CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS r1,
           CASE WHEN tn + fn = 0 THEN 0 ELSE tn / (tn + fn) END AS p0,
           CASE WHEN tn + fp = 0 THEN 0 ELSE tn / (tn + fp) END AS r0,
           tp + fn AS s1, tn + fp AS s0, tn + fp + fn + tp AS total, tn + tp AS right_
    FROM conf
),
f AS (
    SELECT *, CASE WHEN p1 + r1 = 0 THEN 0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1_1,
              CASE WHEN p0 + r0 = 0 THEN 0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f1_0,
              CASE WHEN total = 0 THEN 0 ELSE s1 / total END AS w1,
              CASE WHEN total = 0 THEN 0 ELSE s0 / total END AS w0
    FROM cls
)
SELECT '0' AS label, p0 AS precision, r0 AS recall, f1_0 AS f1, s0 AS support FROM f
UNION ALL SELECT '1', p1, r1, f1_1, s1 FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, CASE WHEN total = 0 THEN 0 ELSE right_ / total END, total FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, total FROM f
UNION ALL SELECT 'weighted avg', p0 * w0 + p1 * w1, r0 * w0 + r1 * w1, f1_0 * w0 + f1_1 * w1, total FROM f
"""
)

EVALUATE_SCORES_SQL = (
    _EVAL
    + f"""
SELECT tn + fp + fn + tp AS rows, fn + tp AS positives, {_AUC_EXPR} AS roc_auc, {_AP_EXPR} AS average_precision,
       CASE WHEN tn + fp + fn + tp > 0 THEN (tn + tp) / (tn + fp + fn + tp) END AS accuracy, tn, fp, fn, tp
FROM conf
"""
)

PROBABILITY_HISTOGRAM_SQL = (
    with_ctes(LATEST_SCORES_CTE)
    + """
, binned AS (
    SELECT CASE WHEN churn_prob >= 0 AND churn_prob <= 1 THEN
             least(greatest(
               CASE WHEN churn_prob < floor(churn_prob * 40) / 40.0 THEN floor(churn_prob * 40) - 1
                    WHEN churn_prob >= (floor(churn_prob * 40) + 1) / 40.0 THEN floor(churn_prob * 40) + 1
                    ELSE floor(churn_prob * 40) END, 0), 39) END AS bin
    FROM latest
)
SELECT CAST(g.bin AS INTEGER) AS bin, g.bin / 40.0 AS lo, (g.bin + 1) / 40.0 AS hi, count(b.bin) AS count
FROM range(40) g(bin) LEFT JOIN binned b ON b.bin = g.bin
GROUP BY g.bin
"""
)
