"""Churn classifier: features, stratified split, scaling, oversampling, boosting.

The label is churn (recency above 90 days) and recency is one of the default
features, so held-out scores come out near perfect; callers can pass another
feature list.

- Split and folds: rows are ordered by a seeded hash within each class and cut
  at per-class quotas (largest remainder), so class shares are exact and the
  choice does not depend on partitioning. Positions within a class come from
  range-partitioned slices, not a window per class.
- Scaling: population mean and deviation of the training rows, applied by a
  ``SQLTransformer`` stage inside the saved ``PipelineModel``, so scoring new
  rows scales them exactly as at training.
- Oversampling (SMOTE): new minority rows x + u (x' - x), with x' among the
  five exact nearest minority neighbours of x (``operators.neighbours``).
- Boosting: first-order gradient boosting (``operators.boosting``), which grows
  the trees of all folds and of the final model together.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.risk import churn_prediction, risk_label
from tillroll.operators import boosting
from tillroll.operators.boosting import BoostedTreesModel
from tillroll.operators.metrics import auc_and_ap
from tillroll.operators.neighbours import k_nearest
from tillroll.operators.ordering import with_position
from tillroll.operators.sampling import seeded_key
from tillroll.session import materialize, read_if_present
from tillroll.sources.versions import add_version, latest_version, new_version_folder

# Model features, in order: raw values, scores, composite score, logs.
CHURN_FEATURES = [
    "recency",
    "frequency",
    "monetary",
    "r_score",
    "f_score",
    "m_score",
    "rfm_score",
    "log_recency",
    "log_frequency",
    "log_monetary",
]
LABEL = "churn"

# Boosting settings: trees, depth, learning rate, row and feature sampling, minimum rows per leaf.
GBT_PARAMS = {
    "maxIter": 300,
    "maxDepth": 5,
    "stepSize": 0.05,
    "subsamplingRate": 0.8,
    "featureSubsetStrategy": "0.8",
    "minInstancesPerNode": 3,
}
SMOTE_NEIGHBOURS = 5
TEST_SHARE = 0.2
FOLDS = 5


class MissingFeaturesError(ValueError):
    """Input lacks feature columns the model needs."""


def require_columns(df: DataFrame, columns: Sequence[str]) -> None:
    """Raise naming every column of ``columns`` that ``df`` lacks."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingFeaturesError(f"missing feature columns: {', '.join(missing)}")


def feature_table(customers: DataFrame, features: Sequence[str] = CHURN_FEATURES) -> DataFrame:
    """customer_id, the features as doubles with nulls as 0, and the churn label."""
    require_columns(customers, [*features, LABEL])
    return customers.select(
        "customer_id",
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in features],
        F.col(LABEL).cast("int").alias(LABEL),
    )


def class_quotas(counts: dict[int, int], share: float) -> dict[int, int]:
    """Rows per class for a sample of ceil(share * n), by largest remainder."""
    n = sum(counts.values())
    if n == 0:
        return {c: 0 for c in counts}
    t = math.ceil(share * n - 1e-12)
    base = {c: (t * k) // n for c, k in counts.items()}
    left = t - sum(base.values())
    order = sorted(counts, key=lambda c: (-((t * counts[c]) % n), c))
    for c in order[:left]:
        base[c] += 1
    return base


def class_counts(df: DataFrame, label: str = LABEL) -> dict[int, int]:
    """Rows per class (a two-row aggregate)."""
    return {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}


def rank_within_class(df: DataFrame, key: str, seed: int, salt: str, label: str = LABEL) -> DataFrame:
    """Add _class_rank: 1-based position within the label class in seeded hash order."""
    ordered = df.withColumn("_h", seeded_key(key, seed, salt))
    placed = with_position(ordered, [F.col(label), F.col("_h"), F.col(key)], "_pos")
    starts = placed.groupBy(label).agg(F.min("_pos").alias("_start"))
    return (
        placed.join(F.broadcast(starts), label)
        .withColumn("_class_rank", F.col("_pos") - F.col("_start") + F.lit(1))
        .drop("_h", "_pos", "_start")
    )


def stratified_split(features: DataFrame, seed: int = 42, test_share: float = TEST_SHARE) -> DataFrame:
    """Add split = 'test' or 'train' with exact per-class test quotas."""
    quotas = class_quotas(class_counts(features), test_share)
    ranked = rank_within_class(features, "customer_id", seed, "split")
    quota = F.lit(0)
    for c, q in quotas.items():
        quota = F.when(F.col(LABEL) == F.lit(c), F.lit(q)).otherwise(quota)
    return ranked.withColumn(
        "split", F.when(F.col("_class_rank") <= quota, F.lit("test")).otherwise(F.lit("train"))
    ).drop("_class_rank")


def scaler_stage(train: DataFrame, features: Sequence[str] = CHURN_FEATURES) -> SQLTransformer:
    """A stage that standardises features with the training rows' population statistics."""
    stats = train.agg(
        *[F.avg(c).alias(f"m_{c}") for c in features], *[F.stddev_pop(c).alias(f"s_{c}") for c in features]
    ).first()
    parts = []
    for c in features:
        mean, std = stats[f"m_{c}"] or 0.0, stats[f"s_{c}"] or 0.0
        expr = f"(`{c}` - ({mean!r})) / ({std!r})" if std > 0 else "0.0D"
        parts.append(f"CAST({expr} AS DOUBLE) AS `z_{c}`")
    return SQLTransformer(statement=f"SELECT *, {', '.join(parts)} FROM __THIS__")


def scaled_vectors(df: DataFrame, scaler: SQLTransformer, features: Sequence[str] = CHURN_FEATURES) -> DataFrame:
    """Rows with a 'features' array<double> of standardised features."""
    scaled = scaler.transform(df)
    return scaled.withColumn("features", F.array(*[F.col(f"z_{c}") for c in features]))


def smote(
    train: DataFrame,
    seed: int = 42,
    neighbours: int = SMOTE_NEIGHBOURS,
    label: str = LABEL,
) -> DataFrame:
    """Training rows plus synthetic minority rows until both classes are equal.

    Input: customer_id, label, features (array<double>, already scaled).
    Output: customer_id (null for new rows), synthetic, label, features, _row
    (a row id, negative for new rows).
    """
    counts = class_counts(train, label)
    if len(counts) < 2:
        raise ValueError("oversampling needs both classes")
    minority = min(counts, key=lambda c: (counts[c], c))
    majority = max(counts, key=lambda c: (counts[c], -c))
    m, d = counts[minority], counts[majority] - counts[minority]
    if m < neighbours + 1:
        raise ValueError(f"the smaller class has {m} rows; oversampling needs at least {neighbours + 1}")
    real = train.select(
        "customer_id", F.lit(False).alias("synthetic"), label, "features", F.col("customer_id").alias("_row")
    )
    if d == 0:
        return real
    minority_rows = train.where(F.col(label) == minority).select("customer_id", "features")
    # Base rows in turn: the i-th minority row (seeded order) seeds
    # floor(d / m) new rows, plus one for the first d mod m rows.
    ranked = with_position(
        minority_rows.withColumn("_h", seeded_key("customer_id", seed, "smote")),
        [F.col("_h"), F.col("customer_id")],
        "_i",
    )
    per_row = F.lit(d // m) + F.when(F.col("_i") <= F.lit(d % m), F.lit(1)).otherwise(F.lit(0))
    seeding = ranked.where(per_row > 0)
    near = k_nearest(minority_rows, "customer_id", "features", neighbours, seekers=seeding)
    vec = minority_rows.select(F.col("customer_id").alias("neighbour"), F.col("features").alias("_nf"))
    lists = (
        near.join(vec, "neighbour")
        .groupBy("customer_id")
        .agg(F.array_sort(F.collect_list(F.struct("rank", "_nf"))).alias("_near"))
    )
    bases = seeding.join(lists, "customer_id").select(
        "customer_id", "features", "_near", "_i", F.explode(F.sequence(F.lit(1), per_row)).alias("_j")
    )
    draw = F.xxhash64(F.lit(f"smote-draw:{seed}"), F.col("customer_id"), F.col("_j"))
    u = (F.pmod(draw, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53)))
    pick = F.pmod(F.xxhash64(F.lit(f"smote-pick:{seed}"), F.col("customer_id"), F.col("_j")), F.size("_near"))
    chosen = F.element_at(F.col("_near"), (pick + F.lit(1)).cast("int"))["_nf"]
    new = bases.select(
        F.lit(None).cast("long").alias("customer_id"),
        F.lit(True).alias("synthetic"),
        F.lit(minority).cast("int").alias(label),
        F.zip_with(F.col("features"), chosen, lambda x, y: x + u * (y - x)).alias("features"),
        (-(F.col("_i") * F.lit(d // m + 1) + F.col("_j"))).alias("_row"),
    )
    return real.unionByName(new)


def fit_trees(resampled: DataFrame, seed: int = 42, params: dict | None = None) -> BoostedTreesModel:
    """Fit boosted trees on (features array, label) rows."""
    return _fit_parts(resampled, [F.lit(True)], seed, params)[0]


def _fit_parts(rows: DataFrame, parts: Sequence[Column], seed: int, params: dict | None) -> list[BoostedTreesModel]:
    return boosting.fit(rows, parts, LABEL, seed, **{**GBT_PARAMS, **(params or {})})


def tree_probability(model, rows: DataFrame) -> DataFrame:
    """Add churn_prob from a fitted tree model to rows holding a 'features' array."""
    scored = model.transform(rows.withColumn("_vec", array_to_vector("features")))
    return scored.withColumn("churn_prob", vector_to_array("probability")[1]).drop("_vec", "probability")


def _with_fold(rows: DataFrame, key: str, seed: int, folds: int) -> DataFrame:
    ranked = rank_within_class(rows, key, seed, "fold")
    return materialize(ranked.withColumn("_fold", F.pmod(F.col("_class_rank") - F.lit(1), F.lit(folds))))


def _held_out_aucs(with_fold: DataFrame, models: Sequence[BoostedTreesModel]) -> list[float]:
    """ROC-AUC of each model on the fold of its number."""

    def one(k: int) -> float:
        held = tree_probability(models[k], with_fold.where(F.col("_fold") == k))
        auc = auc_and_ap(held.select(F.col("churn_prob").alias("score"), F.col(LABEL).alias("label")))
        return auc.select("roc_auc").first()[0]

    with ThreadPoolExecutor(max_workers=len(models)) as pool:
        return list(pool.map(one, range(len(models))))


def fold_aucs(resampled: DataFrame, seed: int = 42, folds: int = FOLDS, params: dict | None = None) -> list[float]:
    """ROC-AUC on each of ``folds`` shuffled stratified folds, whose models are fitted together."""
    with_fold = _with_fold(resampled, "_row", seed, folds)
    return _held_out_aucs(with_fold, _fit_parts(with_fold, [F.col("_fold") != k for k in range(folds)], seed, params))


def fit_with_folds(
    resampled: DataFrame, seed: int = 42, folds: int = FOLDS, params: dict | None = None, train: DataFrame | None = None
) -> tuple[BoostedTreesModel, list[float]]:
    """The trees fitted to all rows and the ROC-AUC of each fold, all fitted together.

    Folds are cut from the oversampled rows. If the real (scaled) training rows
    are given as ``train``, folds are cut from those and only the training part
    of each is oversampled, so that no synthetic row built from a held-out row
    reaches the fit that is scored on it.
    """
    if train is None:
        rows = with_fold = _with_fold(resampled, "_row", seed, folds)
        parts = [*[F.col("_fold") != k for k in range(folds)], F.lit(True)]
    else:
        with_fold = _with_fold(train, "customer_id", seed, folds)
        rows = resampled.select("features", LABEL, F.lit(folds).alias("_part"))
        for k in range(folds):
            rest = with_fold.where(F.col("_fold") != k).select("customer_id", LABEL, "features")
            rows = rows.union(smote(rest, seed).select("features", LABEL, F.lit(k)))
        parts = [F.col("_part") == k for k in range(folds + 1)]
    *models, trees = _fit_parts(rows, parts, seed, params)
    return trees, _held_out_aucs(with_fold, models)


def bundle(scaler: SQLTransformer, trees, features: Sequence[str] = CHURN_FEATURES) -> PipelineModel:
    """Scaler, feature assembly and trees as one model; the feature order is the assembler's."""
    assembler = VectorAssembler(inputCols=[f"z_{c}" for c in features], outputCol="_vec")
    return PipelineModel(stages=[scaler, assembler, trees])


def model_features(model: PipelineModel) -> list[str]:
    """Feature names the model expects, in order."""
    return [c[2:] for c in model.stages[1].getInputCols()]


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """customer_id plus churn_prob, churn_prediction and risk_label for any customer table."""
    require_columns(rows, model_features(model))
    prepared = rows.select(
        "customer_id", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in model_features(model)]
    )
    scored = model.transform(prepared).withColumn("churn_prob", vector_to_array("probability")[1])
    return scored.select(
        "customer_id",
        "churn_prob",
        churn_prediction(F.col("churn_prob")).alias("churn_prediction"),
        risk_label(F.col("churn_prob")).alias("risk_label"),
    )


def save_model(model: PipelineModel, store: str, held_out: DataFrame | None = None) -> str:
    """Add the model (scaler, feature order and trees) to the store; return its folder.

    ``held_out``, the rows kept from training, is stored with it.
    """
    spark = SparkSession.getActiveSession()
    folder = new_version_folder(store)
    model.write().save(folder)
    if held_out is not None:
        held_out.write.parquet(_held_out_folder(folder))
    add_version(spark, store, folder)
    return folder


def _held_out_folder(model_folder: str) -> str:
    return f"{model_folder}-held-out"


def held_out_rows(spark: SparkSession, model_folder: str) -> DataFrame | None:
    """The rows stored with a model, or None if it was saved without any."""
    return read_if_present(spark, _held_out_folder(model_folder))


def latest_model_folder(store: str) -> str | None:
    """Folder of the store's latest model, or None if it has none."""
    return latest_version(SparkSession.getActiveSession(), store)


def load_model(store: str) -> PipelineModel:
    """Load the latest model of a store, or a model folder itself; missing is an error."""
    return PipelineModel.load(latest_model_folder(store) or store)
