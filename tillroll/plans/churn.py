"""Churn model jobs: features, split, oversampling, training, evaluation, scoring.

The trained model (scaler, feature order and trees in one ``PipelineModel``)
is stored under the shared folder, keyed by the tables folder, so scoring jobs
reuse it and train one only when none is stored.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.numeric import round_half_even
from tillroll.functions.risk import churn_prediction, risk_label
from tillroll.operators import churn, metrics, rfm
from tillroll.plans._sql import RFM_CTES, with_ctes
from tillroll.plans.cleaning import clean_lines
from tillroll.plans.scenarios import fixed_scale_scores
from tillroll.session import new_output_dir, stable_dir
from tillroll.sources.csv_files import write_csv
from tillroll.sources.tables import scenarios

log = logging.getLogger(__name__)


def model_path(spark: SparkSession, tables_dir: str) -> str:
    """Where the churn model trained on these tables is stored."""
    key = re.sub(r"[^A-Za-z0-9_.-]+", "_", tables_dir.strip("/")) or "tables"
    return stable_dir(spark, "churn-model", key)


def churn_feature_table(
    spark: SparkSession, tables_dir: str, features: Sequence[str] = churn.CHURN_FEATURES
) -> DataFrame:
    """The model features as doubles (nulls as 0) with the churn label, per customer.

    The default ten features include recency, from which the label is derived;
    pass a shorter list (for example without recency, r_score, rfm_score and
    log_recency) to train a model that does not see the label's source.
    """
    return churn.feature_table(rfm.build_rfm_table(clean_lines(spark, tables_dir)), features)


def stratified_split(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Seeded 80/20 split of customers with exact per-class test counts."""
    return churn.stratified_split(churn_feature_table(spark, tables_dir), seed).select(
        "customer_id", "churn", "split"
    )


def class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per churn class for all customers, train, test and the oversampled train set."""
    features = churn_feature_table(spark, tables_dir)
    counts = churn.class_counts(features)
    counts = {0: counts.get(0, 0), 1: counts.get(1, 0)}
    test = churn.class_quotas(counts, churn.TEST_SHARE)
    train = {c: counts[c] - test[c] for c in counts}
    resampled = {c: max(train.values()) for c in counts}
    rows = []
    for stage, per in [("all", counts), ("train", train), ("test", test), ("train_resampled", resampled)]:
        total = sum(per.values())
        for c in (0, 1):
            rows.append((stage, c, per[c], per[c] / total if total else None))
    # Eight rows of counts derived from a two-row aggregate.
    return spark.createDataFrame(rows, "stage string, churn int, rows bigint, share double")


def prepared(table: DataFrame, seed: int = 42, features: Sequence[str] = churn.CHURN_FEATURES):
    """(scaler, scaled train rows, test rows as they are) from the stratified split of a feature table."""
    split = churn.stratified_split(table, seed)
    train = split.where(F.col("split") == "train")
    scaler = churn.scaler_stage(train, features)
    train_vec = churn.scaled_vectors(train, scaler, features).select("customer_id", "churn", "features")
    return scaler, train_vec, split.where(F.col("split") == "test").select(table.columns)


def smote_oversample(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Scaled training rows plus interpolated minority rows until the classes are equal."""
    _, train_vec, _ = prepared(churn_feature_table(spark, tables_dir), seed)
    return churn.smote(train_vec, seed).select("customer_id", "synthetic", "churn", "features")


def train_and_evaluate(
    spark: SparkSession,
    tables_dir: str,
    seed: int = 42,
    params: dict | None = None,
    features: Sequence[str] = churn.CHURN_FEATURES,
    resample_within_folds: bool = False,
    model_dir: str | None = None,
    customers: DataFrame | None = None,
) -> dict:
    """Split, scale, oversample, cross-validate, fit and evaluate; store the model.

    By default the folds are cut from the oversampled training set;
    ``resample_within_folds`` oversamples only each fold's training part
    instead, which keeps synthetic rows out of the held-out folds. The model is
    stored at ``model_dir`` (by default the store for these tables), with the
    test rows. Pass the customer table as ``customers`` where it is at hand.
    """
    table = churn_feature_table(spark, tables_dir, features) if customers is None else churn.feature_table(customers, features)
    scaler, train_vec, test = prepared(table, seed, features)
    resampled = churn.smote(train_vec, seed).checkpoint(eager=True)
    train = train_vec.checkpoint(eager=True) if resample_within_folds else None
    trees, cv = churn.fit_with_folds(resampled, seed, params=params, train=train)
    model = churn.bundle(scaler, trees, features)
    path = churn.save_model(model, model_dir or model_path(spark, tables_dir), test)
    scored = churn.predict(model, test).join(test.select("customer_id", "churn"), "customer_id")
    held = scored.select(F.col("churn_prob").alias("score"), F.col("churn").alias("label"))
    summary = metrics.auc_and_ap(held).first()
    report = metrics.classification_report(metrics.confusion_counts(held)).collect()
    for row in report:
        log.info("class %s precision=%s recall=%s f1=%s support=%s", row.label, row.precision, row.recall, row.f1, row.support)
    counts = churn.class_counts(train_vec)
    return {
        "model": model,
        "trees": trees,
        "path": path,
        "train_rows": int(sum(counts.values())),
        "test_rows": int(test.count()),
        "test_positives": int(summary["positives"] or 0),
        "resampled_rows": int(2 * max(counts.values())),
        "roc_auc": summary["roc_auc"],
        "average_precision": summary["average_precision"],
        "cv": cv,
    }


def summary_frame(spark: SparkSession, result: dict) -> DataFrame:
    """The figures of ``train_and_evaluate`` as one row."""
    cv = [a for a in result["cv"] if a is not None]
    mean = sum(cv) / len(cv) if cv else None
    std = (sum((a - mean) ** 2 for a in cv) / len(cv)) ** 0.5 if cv else None
    row = (
        result["train_rows"],
        result["test_rows"],
        result["test_positives"],
        result["resampled_rows"],
        result["roc_auc"],
        result["average_precision"],
        mean,
        std,
    )
    frame = spark.createDataFrame(
        [row],
        "train_rows bigint, test_rows bigint, test_positives bigint, resampled_rows bigint, "
        "roc_auc double, average_precision double, cv_auc_mean double, cv_auc_std double",
    )
    return frame.withColumn("roc_auc", round_half_even("roc_auc", 4)).withColumn(
        "average_precision", round_half_even("average_precision", 4)
    )


def churn_model_training(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Train, cross-validate, evaluate and store the churn model; one summary row."""
    return summary_frame(spark, train_and_evaluate(spark, tables_dir, seed))


def churn_train(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Fit the boosted trees on the oversampled training set; describe the fitted model."""
    _, train_vec, _ = prepared(churn_feature_table(spark, tables_dir), seed)
    resampled = churn.smote(train_vec, seed).checkpoint(eager=True)
    trees = churn.fit_trees(resampled, seed)
    fitted = churn.tree_probability(trees, resampled).select(
        F.col("churn_prob").alias("score"), F.col("churn").alias("label")
    )
    auc = metrics.auc_and_ap(fitted).select("roc_auc").scalar()
    return resampled.agg(F.count(F.lit(1)).alias("resampled_rows")).select(
        F.lit(trees.getNumTrees).alias("trees"),
        F.lit(trees.getMaxDepth()).alias("max_depth"),
        F.lit(trees.getStepSize()).alias("step_size"),
        "resampled_rows",
        round_half_even(auc, 4).alias("train_roc_auc"),
    )


def stratified_cv(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """ROC-AUC per fold on 5 stratified folds of the oversampled training set."""
    _, train_vec, _ = prepared(churn_feature_table(spark, tables_dir), seed)
    resampled = churn.smote(train_vec, seed).checkpoint(eager=True)
    aucs = churn.fold_aucs(resampled, seed)
    frame = spark.createDataFrame([(i, a) for i, a in enumerate(aucs)], "fold int, roc_auc double")
    return frame.select(
        "fold",
        "roc_auc",
        F.avg("roc_auc").over(_all()).alias("mean_auc"),
        F.stddev_pop("roc_auc").over(_all()).alias("std_auc"),
    )


def _all():
    # Five fold rows: the window spans them all.
    return Window.partitionBy()


def load_or_train(spark: SparkSession, tables_dir: str, seed: int = 42):
    """The stored churn model for these tables, training and storing one if needed."""
    path = model_path(spark, tables_dir)
    if churn.latest_model_folder(path):
        return churn.load_model(path)
    log.info("no stored churn model at %s; training one", path)
    return train_and_evaluate(spark, tables_dir, seed)["model"]


def evaluation_tables(scored: DataFrame, model: PipelineModel) -> dict[str, DataFrame]:
    """How well ``churn_prob`` predicts ``churn``, as tables by name.

    ``report`` (per class), ``confusion_matrix``, ``roc_curve``, ``ranking``
    (ROC-AUC and average precision) and ``importances`` of the model's features.
    """
    counts = metrics.confusion_counts(scored, "churn_prob", "churn")
    return {
        "report": metrics.classification_report(counts),
        "confusion_matrix": metrics.confusion_matrix(counts),
        "roc_curve": metrics.roc_curve(scored, "churn_prob", "churn"),
        "ranking": metrics.auc_and_ap(scored, "churn_prob", "churn"),
        "importances": importances(scored.sparkSession, model),
    }


def holdout_evaluation(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score the customers held out from the stored model's training, and write its evaluation.

    Trains a model first if none is stored with its held-out rows. The tables of
    ``evaluation_tables`` are written under their names beside the scores.
    """
    folder = churn.latest_model_folder(model_path(spark, tables_dir))
    test = churn.held_out_rows(spark, folder) if folder else None
    if test is None:
        folder = train_and_evaluate(spark, tables_dir)["path"]
        test = churn.held_out_rows(spark, folder)
    model = churn.load_model(folder)
    out = new_output_dir(spark, "holdout_evaluation", out_dir)
    scored = churn.predict(model, test).join(test.select("customer_id", "churn"), "customer_id")
    scored.select("customer_id", "churn", "churn_prob", "churn_prediction").write.parquet(f"{out}/scores")
    written = spark.read.parquet(f"{out}/scores")
    for name, table in evaluation_tables(written, model).items():
        table.write.parquet(f"{out}/{name}")
    return written


def feature_importance(spark: SparkSession, tables_dir: str, top_n: int = 10) -> DataFrame:
    """The stored churn model's most important features with their importance."""
    return importances(spark, load_or_train(spark, tables_dir), top_n)


def importances(spark: SparkSession, model: PipelineModel, top_n: int = 10) -> DataFrame:
    """The model's most important features with their importance (summing to 1 over all)."""
    weights = model.stages[-1].featureImportances.toArray()
    names = churn.model_features(model)
    ranked = sorted(zip(names, weights), key=lambda p: (-p[1], p[0]))[:top_n]
    return spark.createDataFrame(
        [(i + 1, n, float(w)) for i, (n, w) in enumerate(ranked)], "rank int, feature string, importance double"
    )


def score_customers(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Churn probability, prediction and risk band for every customer; exported as CSV."""
    model = load_or_train(spark, tables_dir)
    scored = churn.predict(model, churn_feature_table(spark, tables_dir))
    out = new_output_dir(spark, "score_customers", out_dir)
    scored.write.mode("overwrite").parquet(f"{out}/scores")
    written = spark.read.parquet(f"{out}/scores")
    write_csv(written, f"{out}/scores_csv")
    return written


def scenario_churn_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churn probability and risk band for each valid what-if customer."""
    model = load_or_train(spark, tables_dir)
    scored_inputs = fixed_scale_scores(scenarios(spark, tables_dir)).withColumn(
        "customer_id", F.col("scenario_id")
    )
    valid = scored_inputs.where("valid")
    probs = churn.predict(model, valid).select(F.col("customer_id").alias("scenario_id"), "churn_prob")
    return scored_inputs.select("scenario_id", "valid").join(probs, "scenario_id", "left").select(
        "scenario_id",
        "valid",
        "churn_prob",
        churn_prediction(F.col("churn_prob")).alias("churn_prediction"),
        risk_label(F.col("churn_prob")).alias("risk_label"),
    )


CHURN_FEATURE_TABLE_SQL = (
    with_ctes(RFM_CTES)
    + """
SELECT customer_id, CAST(recency AS DOUBLE) AS recency, CAST(frequency AS DOUBLE) AS frequency,
       CAST(monetary AS DOUBLE) AS monetary, CAST(r_score AS DOUBLE) AS r_score, CAST(f_score AS DOUBLE) AS f_score,
       CAST(m_score AS DOUBLE) AS m_score, rfm_score, coalesce(log_recency, 0) AS log_recency,
       coalesce(log_frequency, 0) AS log_frequency, coalesce(log_monetary, 0) AS log_monetary, churn
FROM rfm
"""
)

CLASS_BALANCE_SQL = (
    with_ctes(RFM_CTES)
    + """
, n AS (SELECT count(*) AS n, count(*) FILTER (WHERE churn = 0) AS n0, count(*) FILTER (WHERE churn = 1) AS n1 FROM rfm),
t AS (SELECT n, n0, n1, CAST(ceil(0.2 * n) AS BIGINT) AS t FROM n),
q AS (
    SELECT n0, n1, t, (t * n0) // n AS b0, (t * n1) // n AS b1, (t * n0) % n AS r0, (t * n1) % n AS r1 FROM t
),
test AS (
    SELECT n0, n1,
           b0 + CASE WHEN t - b0 - b1 >= 1 AND (r0 > r1 OR (r0 = r1)) THEN 1 ELSE 0 END
              + CASE WHEN t - b0 - b1 >= 2 THEN 1 ELSE 0 END AS t0,
           b1 + CASE WHEN t - b0 - b1 >= 1 AND r1 > r0 THEN 1 ELSE 0 END
              + CASE WHEN t - b0 - b1 >= 2 THEN 1 ELSE 0 END AS t1
    FROM q
),
counts AS (
    SELECT 'all' AS stage, n0 AS c0, n1 AS c1 FROM test
    UNION ALL SELECT 'train', n0 - t0, n1 - t1 FROM test
    UNION ALL SELECT 'test', t0, t1 FROM test
    UNION ALL SELECT 'train_resampled', greatest(n0 - t0, n1 - t1), greatest(n0 - t0, n1 - t1) FROM test
)
SELECT stage, 0 AS churn, c0 AS rows, c0 / (c0 + c1) AS share FROM counts
UNION ALL SELECT stage, 1, c1, c1 / (c0 + c1) FROM counts
"""
)
