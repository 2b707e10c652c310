"""Boosted trees for several models at a time."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from tillroll.operators import boosting, churn

SETTINGS = {"maxIter": 4, "maxDepth": 3, "stepSize": 0.5, "subsamplingRate": 1.0, "featureSubsetStrategy": "1.0", "minInstancesPerNode": 3}


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(5)
    points = rng.integers(0, 12, (600, 2))
    data = [(i, [float(a), float(b)], int((a > 5) != (b > 7)), i % 3) for i, (a, b) in enumerate(points.tolist())]
    return spark.createDataFrame(data, "id long, features array<double>, churn int, part int").checkpoint()


def chances(model, rows):
    scored = model.transform(rows.withColumn("_vec", array_to_vector("features")))
    return {r.id: r.p for r in scored.select("id", vector_to_array("probability")[1].alias("p")).collect()}


def test_models_fitted_together_equal_those_fitted_alone(spark, rows):
    parts = [F.col("part") != 0, F.col("part") != 1, F.lit(True)]
    jobs = []
    for group in (parts, parts[:1], parts[1:2], parts[2:]):
        spark.sparkContext.setJobGroup(f"fit {len(jobs)}", "")
        jobs.append((boosting.fit(rows, group, "churn", 1, **SETTINGS), len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"fit {len(jobs)}"))))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    (together, passes), *alone = jobs
    assert [chances(m, rows) for m in together] == [chances(m, rows) for (m,), _ in alone]
    assert passes <= max(n for _, n in alone)
    labels = {r.id: r.churn for r in rows.collect()}
    assert all((p >= 0.5) == labels[i] for i, p in chances(together[2], rows).items())


def test_first_tree_is_the_best_variance_split(spark, rows):
    (model,) = boosting.fit(rows, [F.lit(True)], "churn", 1, **{**SETTINGS, "maxIter": 1, "maxDepth": 1})
    x = np.array([r.features for r in rows.orderBy("id").collect()])
    y = np.array([2.0 * r.churn - 1 for r in rows.orderBy("id").collect()])
    splits = {(f, c): sum(s.size * s.var() for s in (y[x[:, f] <= c], y[x[:, f] > c])) for f in (0, 1) for c in range(11)}
    feature, cut = min(splits, key=splits.get)
    means = np.where(x[:, feature] <= cut, y[x[:, feature] <= cut].mean(), y[x[:, feature] > cut].mean())
    assert list(dict(sorted(chances(model, rows).items())).values()) == pytest.approx(1 / (1 + np.exp(-2 * means)))
    assert model.featureImportances[feature] == 1 and model.getNumTrees == 1


def test_folds_can_be_oversampled_apart(spark):
    rng = np.random.default_rng(3)
    data = [(i, int(x > 0.7), [float(x), float(y)]) for i, (x, y) in enumerate(rng.random((200, 2)))]
    train = spark.createDataFrame(data, "customer_id long, churn int, features array<double>")
    trees, aucs = churn.fit_with_folds(churn.smote(train), folds=2, params=SETTINGS, train=train)
    assert trees.getNumTrees == 4 and len(aucs) == 2 and min(aucs) > 0.9
