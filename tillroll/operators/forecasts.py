"""Forecasts of what customers do next, learned from past months only.

A model is trained on the monthly snapshots of customers (``operators.history``)
whose outcome was known at the test date, and applied to the customers of the
latest snapshot with a known outcome. Nothing dated at or after the test date
takes part in training or features, so the comparison with what happened is a
fair test, and later sales never change an earlier forecast.

Forests add up whole numbers (rows per class, whole amounts), which gives the
same sums in whatever order tasks finish, and each tree draws its rows by their
place. With the training rows in a fixed order, equal data give an equal model.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.churn import CHURN_FEATURES
from tillroll.operators.rfm import add_log_features
from tillroll.session import materialize

# Size and depth of the forests, and the fewest training rows that a leaf speaks for.
FOREST = {"numTrees": 100, "maxDepth": 6, "minInstancesPerNode": 20}
# Training rows of one partition, some megabytes.
ROWS_PER_PARTITION = 20_000


def past_and_test(history: DataFrame, horizon_days: int = 90) -> tuple[DataFrame, DataFrame]:
    """Training rows, whose outcomes end by the test date, and the test date's own rows.

    The test date is the latest snapshot with a known outcome. Raises
    ``ValueError`` if there is none, or nothing to learn from before it.
    """
    known = history.where("churned is not null")
    test_date: dt.date | None = known.agg(F.max("snapshot")).first()[0]
    if test_date is None:
        raise ValueError("no snapshot has a known outcome")
    past = known.where(F.col("snapshot") <= F.lit(test_date - dt.timedelta(days=horizon_days)))
    rows = past.count()
    if not rows:
        raise ValueError(f"no snapshot lies {horizon_days} days or more before {test_date}")
    ordered = past.repartition(1 + rows // ROWS_PER_PARTITION, "customer_id").sortWithinPartitions("customer_id", "snapshot")
    return materialize(with_features(ordered)), with_features(known.where(F.col("snapshot") == F.lit(test_date)))


def with_features(history: DataFrame) -> DataFrame:
    """Add the churn model's features as numbers, nulls as 0; the outcome columns stay."""
    return add_log_features(history).select(
        "snapshot",
        "customer_id",
        "next_revenue",
        "churned",
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in CHURN_FEATURES],
    )


def _fit(forest, past: DataFrame, label) -> PipelineModel:
    """The forest with its feature order, fitted to ``label``."""
    assembler = VectorAssembler(inputCols=CHURN_FEATURES, outputCol="features")
    rows = assembler.transform(past).select("features", label.cast("double").alias("label"))
    return PipelineModel(stages=[assembler, forest.fit(rows)])


def fit_churn(past: DataFrame, seed: int = 42) -> PipelineModel:
    """Forest that predicts whether a customer buys nothing within the horizon."""
    return _fit(RandomForestClassifier(seed=seed, **FOREST), past, F.col("churned"))


def churn_probability(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``churn_prob``, which is 0 if no customer of the training rows churned."""
    chances = vector_to_array("probability")
    return model.transform(rows).withColumn("churn_prob", F.coalesce(F.get(chances, 1), F.lit(0.0)))


def fit_revenue(past: DataFrame, seed: int = 42) -> PipelineModel:
    """Forest that predicts the revenue within the horizon.

    Most customers spend nothing and a few spend most. A leaf predicts the mean
    of its customers, so the zeros count and no amount needs to be left out.
    """
    return _fit(RandomForestRegressor(seed=seed, **FOREST), past, F.round("next_revenue"))


def predicted_revenue(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``predicted_revenue``, a mean of amounts spent and so never negative."""
    return model.transform(rows).withColumnRenamed("prediction", "predicted_revenue")
