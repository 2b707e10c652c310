"""Boosted trees for two classes, several models at a time.

Trees are grown as MLlib's ``GBTClassifier`` grows them: each one is fitted to
the gradient of the log loss by variance, on a share of the rows, with a share
of the features for each node; a leaf holds the mean of its rows. Training
models one by one costs a few Spark jobs for every level of every tree, so here
all models grow their trees together, in one pass over the rows for each level.

- Features are cut into at most 32 bins at their quantiles. Rows that fall into
  the same bins look alike to every tree, so they are kept once, with their
  number for each model and class.
- A pass returns sums for each node, feature and bin. Their size does not
  depend on the number of rows; the best splits are chosen from them.
- Rows are dealt by their bins and kept in a fixed order, and sums are added in
  the order of partitions, so equal bins give equal models.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.session import materialize

BINS = 32
# Distinct rows of bins that a task works on, some megabytes at most. A few
# thousand are worth a task of their own, up to so many tasks.
FEW_ROWS, MANY_ROWS, TASKS = 4_000, 32_000, 8
# Trees after which the rows' scores are stored, so that a lost task repeats few trees.
STORE_EVERY = 25
# Rows that a task scores at a time.
BLOCK = 1024


class Trees(NamedTuple):
    """Whole binary trees of one depth, by level; a node that does not split sends all rows left."""

    feature: np.ndarray  # (..., 2 ** depth - 1)
    cut: np.ndarray  # (..., 2 ** depth - 1); values up to the cut go left
    leaf: np.ndarray  # (..., 2 ** depth)


class Rows(NamedTuple):
    """Rows of one partition, each standing for all rows with its bins."""

    bins: np.ndarray  # (features, rows)
    counts: np.ndarray  # (models, classes, rows)
    score: np.ndarray  # (models, rows), the trees' sum so far
    drawn: np.ndarray  # (models, rows), how many the current tree is fitted on
    target: np.ndarray  # (models, rows), the sum of what it is fitted to


class BoostedTreesModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted trees: adds ``probability`` of both classes to rows with a vector ``_vec``."""

    maxDepth = Param(Params._dummy(), "maxDepth", "depth of the trees", TypeConverters.toInt)
    stepSize = Param(Params._dummy(), "stepSize", "share of each tree after the first", TypeConverters.toFloat)
    features = Param(Params._dummy(), "features", "feature of each node, tree by tree", TypeConverters.toListInt)
    cuts = Param(Params._dummy(), "cuts", "largest value that goes left, tree by tree", TypeConverters.toListFloat)
    leaves = Param(Params._dummy(), "leaves", "weighted leaf values, tree by tree", TypeConverters.toListFloat)
    importances = Param(Params._dummy(), "importances", "share of each feature in the gain", TypeConverters.toListFloat)

    @property
    def getNumTrees(self) -> int:
        return len(self.getOrDefault("leaves")) >> self.getMaxDepth()

    def getMaxDepth(self) -> int:
        return self.getOrDefault("maxDepth")

    def getStepSize(self) -> float:
        return self.getOrDefault("stepSize")

    @property
    def featureImportances(self) -> DenseVector:
        return DenseVector(self.getOrDefault("importances"))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        depth, count, features = self.getMaxDepth(), self.getNumTrees, len(self.getOrDefault("importances"))
        trees = Trees(*(np.array(self.getOrDefault(name)).reshape(count, -1) for name in ("features", "cuts", "leaves")))

        @F.arrow_udf("double")
        def chance(vectors: pa.Array) -> pa.Array:
            values = vectors.flatten().to_numpy().reshape(-1, features)
            blocks = [_sum_of_trees(trees, values[i : i + BLOCK], depth) for i in range(0, len(values), BLOCK)]
            return pa.array(1 / (1 + np.exp(-2 * np.concatenate(blocks))) if blocks else [], pa.float64())

        scored = dataset.withColumn("_chance", chance(vector_to_array("_vec")))
        return scored.withColumn("probability", array_to_vector(F.array(F.lit(1.0) - F.col("_chance"), "_chance"))).drop("_chance")


def _sum_of_trees(trees: Trees, values: np.ndarray, depth: int) -> np.ndarray:
    tree, row = np.arange(len(trees.leaf)), np.arange(len(values))[:, None]
    node = np.zeros((len(values), len(tree)), int)
    for _ in range(depth):
        node = 2 * node + 1 + (values[row, trees.feature[tree, node]] > trees.cut[tree, node])
    return trees.leaf[tree, node - trees.feature.shape[1]].sum(axis=1)


def fit(
    rows: DataFrame,
    parts: Sequence[Column],
    label: str,
    seed: int,
    maxIter: int,
    maxDepth: int,
    stepSize: float,
    subsamplingRate: float,
    featureSubsetStrategy: str,
    minInstancesPerNode: int,
) -> list[BoostedTreesModel]:
    """One model for each condition of ``parts``, fitted on the rows that meet it.

    Input: features (array<double>) and a 0/1 label. The settings are those of
    ``GBTClassifier``, with ``featureSubsetStrategy`` as a share of the features.
    """
    cuts = feature_cuts(rows)
    current = rows_by_bins(rows, parts, label, cuts)
    models, features, nodes = len(parts), len(cuts), 2**maxDepth - 1
    tried = math.ceil(float(featureSubsetStrategy) * features)
    rng = np.random.default_rng(seed)
    grown, gains = [], np.zeros((models, features))
    for number in range(maxIter):
        before = current
        current = before.mapPartitionsWithIndex(_next_target(grown[-1] if grown else None, [seed, number], subsamplingRate))
        current.persist(StorageLevel.MEMORY_AND_DISK)
        if number % STORE_EVERY == STORE_EVERY - 1:
            current.checkpoint()
        tree = Trees(np.zeros((models, nodes), int), np.full((models, nodes), BINS - 1), np.zeros((models, nodes + 1)))
        may_split = np.ones((models, 1), bool)
        for level in range(maxDepth):
            sums = sum(current.mapPartitions(_level_sums(tree, level)).collect())
            here = slice(2**level - 1, 2 ** (level + 1) - 1)
            drawn = rng.random((models, 2**level, features)).argsort(axis=2) < tried
            tree.feature[:, here], tree.cut[:, here], gain, children = _best_splits(sums, drawn & may_split[:, :, None], minInstancesPerNode)
            np.add.at(gains, (np.arange(models)[:, None], tree.feature[:, here]), gain)
            may_split = np.repeat(gain > 0, 2, axis=1)
            if not may_split.any():
                break
        values = _ratio(children[..., 1], children[..., 0]) * (stepSize if grown else 1.0)
        # Below nodes that no longer split, every leaf has their value.
        tree.leaf[:] = np.repeat(values, tree.leaf.shape[1] // values.shape[1], axis=1)
        before.unpersist()
        grown.append(tree)
    current.unpersist()
    return [_model([Trees(*(x[m] for x in tree)) for tree in grown], cuts, gains[m], maxDepth, stepSize) for m in range(models)]


def feature_cuts(rows: DataFrame) -> list[np.ndarray]:
    """For each feature, the distinct values that end its bins; the last bin is open."""
    shares = F.array(*[F.lit(i / BINS) for i in range(1, BINS)])
    features = rows.select(F.size("features")).first()[0]
    found = rows.agg(*[F.percentile_approx(F.col("features")[i], shares) for i in range(features)]).first()
    return [np.unique(values) for values in found]


def rows_by_bins(rows: DataFrame, parts: Sequence[Column], label: str, cuts: list[np.ndarray]) -> RDD:
    """Distinct rows of bins with their number for each part and class, one ``Rows`` a partition."""

    @F.arrow_udf("binary")
    def bins(features: pa.Array) -> pa.Array:
        values = features.flatten().to_numpy().reshape(-1, len(cuts))
        found = np.stack([np.searchsorted(c, values[:, i]) for i, c in enumerate(cuts)], axis=1)
        return pa.array([row.tobytes() for row in found.astype(np.uint8)], pa.binary())

    flags = rows.select(bins("features").alias("bins"), label, *[part.alias(f"_part{i}") for i, part in enumerate(parts)])
    numbers = [F.count_if(F.col(f"_part{i}") & (F.col(label) == F.lit(c))) for i in range(len(parts)) for c in (0, 1)]
    distinct = materialize(flags.groupBy("bins").agg(F.array(*numbers).alias("numbers")))

    models = len(parts)

    def gather(part: Iterator) -> Iterator[Rows]:
        held = list(part)
        codes = np.frombuffer(b"".join(r.bins for r in held), np.uint8).reshape(-1, len(cuts))
        counts = np.array([r.numbers for r in held], np.int64).reshape(len(held), models, 2)
        nothing = np.zeros((models, len(held)))
        yield Rows(np.ascontiguousarray(codes.T), np.ascontiguousarray(counts.transpose(1, 2, 0)), nothing, nothing, nothing)

    count = distinct.count()
    tasks = max(min(count // FEW_ROWS, TASKS), count // MANY_ROWS, 1)
    dealt = distinct.repartition(tasks, "bins").sortWithinPartitions("bins")
    return dealt.rdd.mapPartitions(gather).persist(StorageLevel.MEMORY_AND_DISK)


def _next_target(last: Trees | None, seed: list[int], share: float):
    """Add the last tree to the scores, and draw the rows and targets of the next one."""

    def step(partition: int, blocks: Iterator[Rows]) -> Iterator[Rows]:
        rng = np.random.default_rng([*seed, partition])
        for rows in blocks:
            score = rows.score
            # The first tree is fitted to the classes, as -1 and 1.
            targets = [np.full_like(score, -1.0), np.full_like(score, 1.0)]
            if last is not None:
                depth = last.leaf.shape[1].bit_length() - 1
                score = score + np.stack([last.leaf[m, _node(rows.bins, last, m, depth)] for m in range(len(score))])
                targets = [-4 / (1 + np.exp(-2 * score)), 4 / (1 + np.exp(2 * score))]
            drawn = rng.binomial(rows.counts, share) if share < 1 else rows.counts
            target = drawn[:, 0] * targets[0] + drawn[:, 1] * targets[1]
            yield rows._replace(score=score, drawn=drawn.sum(axis=1).astype(float), target=target)

    return step


def _node(bins: np.ndarray, tree: Trees, model: int, depth: int) -> np.ndarray:
    """Which node of a level each row reaches, from 0."""
    node, row = np.zeros(bins.shape[1], int), np.arange(bins.shape[1])
    for _ in range(depth):
        node = 2 * node + 1 + (bins[tree.feature[model, node], row] > tree.cut[model, node])
    return node - (2**depth - 1)


def _level_sums(tree: Trees, level: int):
    """Number of rows and sum of targets by model, feature, node of the level and bin."""

    def sums(blocks: Iterator[Rows]) -> Iterator[np.ndarray]:
        for rows in blocks:
            out = np.empty((len(rows.score), len(rows.bins), 2, 2**level * BINS))
            for m in range(len(out)):
                start = _node(rows.bins, tree, m, level) * BINS
                for f, codes in enumerate(rows.bins):
                    at = start + codes
                    out[m, f, 0] = np.bincount(at, rows.drawn[m], out.shape[3])
                    out[m, f, 1] = np.bincount(at, rows.target[m], out.shape[3])
            yield out

    return sums


def _ratio(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.divide(a, b, out=np.zeros_like(a), where=b > 0)


def _best_splits(sums: np.ndarray, allowed: np.ndarray, least: int) -> tuple[np.ndarray, ...]:
    """Feature, last bin to the left and gain by model and node, and the sums of both children."""
    models, features, _, width = sums.shape
    left = sums.reshape(models, features, 2, -1, BINS).cumsum(axis=4).transpose(0, 3, 1, 4, 2)  # model, node, feature, bin
    whole = left[:, :, :, -1:]
    right = whole - left
    explained = lambda part: _ratio(part[..., 1] ** 2, part[..., 0])
    gain = explained(left) + explained(right) - explained(whole)
    # What rounding leaves of equal targets is no gain.
    fits = (left[..., 0] >= least) & (right[..., 0] >= least) & allowed[..., None] & (gain > 1e-12 * explained(whole))
    flat = np.where(fits, gain, 0.0).reshape(models, width // BINS, -1)
    best = flat.argmax(axis=2)
    gain = np.take_along_axis(flat, best[..., None], axis=2)[..., 0]
    feature, cut = np.where(gain > 0, best // BINS, 0), np.where(gain > 0, best % BINS, BINS - 1)
    at = (np.arange(models)[:, None], np.arange(width // BINS), feature, cut)
    return feature, cut, gain, np.stack([left[at], right[at]], axis=2).reshape(models, -1, 2)


def _model(trees: list[Trees], cuts: list[np.ndarray], gains: np.ndarray, depth: int, step: float) -> BoostedTreesModel:
    ends = np.full((len(cuts), BINS), sys.float_info.max)
    for f, values in enumerate(cuts):
        ends[f, : len(values)] = values
    feature = np.concatenate([t.feature for t in trees])
    model = BoostedTreesModel()
    return model._set(
        maxDepth=depth,
        stepSize=step,
        features=feature.tolist(),
        cuts=ends[feature, np.concatenate([t.cut for t in trees])].tolist(),
        leaves=np.concatenate([t.leaf for t in trees]).tolist(),
        importances=(gains / (gains.sum() or 1.0)).tolist(),
    )
