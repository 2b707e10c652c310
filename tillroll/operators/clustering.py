"""Customer clustering on standardised log-RFM features.

- Standardisation uses the population deviation (dividing by n), and maps a
  constant column to 0. MLlib's ``StandardScaler`` divides by n - 1 and does not
  centre by default, so the scaling is written out here.
- Assignment to a small set of centres (k rows, k at most a few dozen) goes
  through an array of the centres attached to every row; each row picks the
  nearest by (distance, id), so ties go to the lower id. No join multiplies rows.
- Cluster names rank the clusters' mean recency (ascending) and mean frequency
  and monetary value (descending), ties averaged, and map the mean rank to one
  of four names. The per-cluster table has k rows.
- Silhouette uses plain Euclidean distance (MLlib's ``ClusteringEvaluator``
  uses squared distance), within a seeded sample of at most ``max_points``
  customers; with no more customers than that it is exact.
- k-means runs Lloyd's algorithm for many (k, start) configurations at once,
  one grouped aggregation per step for all of them, keeps the least-inertia
  start per k, and refines the chosen fit to a fixed point. Starts are drawn by
  k-means++ from all customers, again one aggregation per step. Clusters are
  numbered by ascending mean of the first feature.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.operators.sampling import seeded_key
from tillroll.session import materialize
from tillroll.sources.versions import add_version, latest_version, new_version_folder

Z_FEATURES = ["z_log_recency", "z_log_frequency", "z_log_monetary"]
LOG_FEATURES = ["log_recency", "log_frequency", "log_monetary"]

# Tasks that share the distances of a silhouette.
SILHOUETTE_TASKS = 32
# Rows that a task compares with the whole sample of a silhouette at a time.
SILHOUETTE_ROWS = 256
# Rows that a task compares with all centres at a time.
BLOCK = 4096

# Cluster names by mean rank, best first, with the share of clusters each covers.
CLUSTER_NAMES = [(0.25, "Champions"), (0.50, "Loyalists"), (0.75, "At Risk")]
LAST_CLUSTER_NAME = "Lost / Hibernating"


def standardize(df: DataFrame, columns: Sequence[str] = LOG_FEATURES, prefix: str = "z_") -> DataFrame:
    """Add z_<col> = (col - mean) / population std, 0 when the std is 0."""
    moments = df.agg(
        *[F.avg(c).alias(f"_m_{c}") for c in columns], *[F.stddev_pop(c).alias(f"_s_{c}") for c in columns]
    )
    out = df
    for c in columns:
        mean = moments.select(f"_m_{c}").scalar()
        std = moments.select(f"_s_{c}").scalar()
        z = F.when(std > 0, (F.col(c) - mean) / std).otherwise(F.when(F.col(c).isNotNull(), F.lit(0.0)))
        out = out.withColumn(f"{prefix}{c}", z)
    return out


def fit_scaler(customers: DataFrame, columns: Sequence[str] = LOG_FEATURES) -> DataFrame:
    """One row with the mean and population deviation of each column."""
    return customers.agg(
        *[F.avg(c).alias(f"mean_{c}") for c in columns], *[F.stddev_pop(c).alias(f"std_{c}") for c in columns]
    )


def save_clustering(scaler: DataFrame, centres: DataFrame, store: str) -> str:
    """Add a fitted clustering to the store; return its folder.

    ``scaler`` is the row of ``fit_scaler``; ``centres`` has cluster, the
    standardised features and cluster_name, null for clusters without members.
    """
    folder = new_version_folder(store)
    scaler.write.parquet(f"{folder}/scaler")
    centres.select("cluster", *Z_FEATURES, "cluster_name").write.parquet(f"{folder}/centres")
    add_version(scaler.sparkSession, store, folder)
    return folder


def load_clustering(spark: SparkSession, store: str) -> tuple[DataFrame, DataFrame]:
    """Scaler and centres of the store's latest clustering; an error if it has none."""
    folder = latest_version(spark, store)
    if folder is None:
        raise FileNotFoundError(f"no clustering is stored at {store}")
    return spark.read.parquet(f"{folder}/scaler"), spark.read.parquet(f"{folder}/centres")


def place_in_clustering(customers: DataFrame, scaler: DataFrame, centres: DataFrame) -> DataFrame:
    """Add cluster and cluster_name by a fitted clustering, which stays as it is."""
    moments = scaler.first()
    scaled = customers
    for c, z in zip(LOG_FEATURES, Z_FEATURES):
        mean, std = moments[f"mean_{c}"], moments[f"std_{c}"]
        scaled = scaled.withColumn(z, (F.col(c) - F.lit(mean)) / F.lit(std) if std else F.lit(0.0))
    placed = nearest_centre(scaled, centres, "cluster", Z_FEATURES, "cluster").drop(*Z_FEATURES)
    # One row per cluster.
    return placed.join(F.broadcast(centres.select("cluster", "cluster_name")), "cluster", "left")


def centre_array(centres: DataFrame, id_col: str, features: Sequence[str]) -> Column:
    """The centres as one array of structs (id, features...), as a scalar subquery."""
    return centres.agg(F.array_sort(F.collect_list(F.struct(F.col(id_col).alias("id"), *features)))).scalar()


def nearest_centre(points: DataFrame, centres: DataFrame, id_col: str, features: Sequence[str], out: str) -> DataFrame:
    """Add the id of the nearest centre (Euclidean, ties to the lower id)."""
    with_centres = points.withColumn("_centres", centre_array(centres, id_col, features))

    def dist2(c: Column) -> Column:
        total = F.lit(0.0)
        for f in features:
            total = total + F.pow(F.col(f) - c[f], 2)
        return total

    best = F.array_min(F.transform("_centres", lambda c: F.struct(dist2(c).alias("d"), c["id"].alias("id"))))
    return with_centres.withColumn(out, best["id"].cast("int")).drop("_centres")


def average_rank(value: Column, ascending: bool) -> Column:
    """Rank over the (small) cluster table, ties taking the mean of their ranks."""
    order = value.asc() if ascending else value.desc()
    rank = F.rank().over(Window.orderBy(order))
    ties = F.count(F.lit(1)).over(Window.partitionBy(value))
    return rank + (ties - F.lit(1)) / F.lit(2.0)


def cluster_names(assigned: DataFrame, cluster: str = "cluster") -> DataFrame:
    """(cluster, cluster_name) for clusters with members, from mean R, F and M."""
    means = assigned.groupBy(cluster).agg(
        F.avg(F.col("recency").cast("double")).alias("_r"),
        F.avg(F.col("frequency").cast("double")).alias("_f"),
        F.avg(F.col("monetary").cast("double")).alias("_m"),
    )
    # k rows: windows without partitioning stay tiny.
    ranked = means.select(
        cluster,
        (
            (average_rank(F.col("_r"), True) + average_rank(F.col("_f"), False) + average_rank(F.col("_m"), False))
            / F.lit(3.0)
        ).alias("_a"),
        F.count(F.lit(1)).over(Window.partitionBy()).alias("_c"),
    )
    name = None
    for share, label in CLUSTER_NAMES:
        cond = F.col("_a") <= F.lit(share) * F.col("_c")
        name = F.when(cond, F.lit(label)) if name is None else name.when(cond, F.lit(label))
    return ranked.select(cluster, name.otherwise(F.lit(LAST_CLUSTER_NAME)).alias("cluster_name"))


def with_cluster_names(assigned: DataFrame, cluster: str = "cluster") -> DataFrame:
    """Add cluster_name to assigned rows (the name table has one row per cluster)."""
    return assigned.join(F.broadcast(cluster_names(assigned, cluster)), cluster, "left")


def silhouette_sample(points: DataFrame, key: str, seed: int = 42, max_points: int = 5000) -> DataFrame:
    """The rows that ``silhouette`` evaluates: at most ``max_points``, in seeded order."""
    return points.orderBy(seeded_key(key, seed, "silhouette-eval"), F.col(key)).limit(max_points)


def silhouette(
    points: DataFrame,
    key: str,
    cluster: str,
    features: Sequence[str] = Z_FEATURES,
    seed: int = 42,
    max_points: int = 5000,
) -> DataFrame:
    """One row (silhouette, n_used): mean silhouette with plain Euclidean distance.

    Evaluated within one seeded sample of at most ``max_points`` rows: their
    distances to each other, and the clusters they belong to. Exact when the
    data is smaller. Null with fewer than two clusters.
    """
    members = points.select(key, cluster, *features).where(F.col(cluster).isNotNull())
    sampled = materialize(silhouette_sample(members, key, seed, max_points))
    # Every task compares its rows with the whole sample, which is bounded.
    rows = sampled.select(cluster, *features).collect()
    ids, group = np.unique(np.array([r[0] for r in rows], dtype=np.int64), return_inverse=True)
    at = np.array([r[1:] for r in rows], dtype=float).reshape(len(rows), len(features))
    member = np.eye(len(ids))[group]

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, SILHOUETTE_ROWS):
                cluster_id, *coordinates = [c.to_numpy(zero_copy_only=False) for c in batch.slice(i, SILHOUETTE_ROWS).columns]
                values = _silhouettes(np.column_stack(coordinates), np.searchsorted(ids, cluster_id), at, member)
                yield pa.RecordBatch.from_arrays([pa.array(values, from_pandas=True)], ["s"])

    plain = [F.col(cluster).cast("long"), *[F.col(f).cast("double") for f in features]]
    scored = sampled.repartition(SILHOUETTE_TASKS, key).select(*plain).mapInArrow(score, "s double")
    mean = F.avg("s") if len(ids) >= 2 else F.lit(None).cast("double")
    return scored.agg(mean.alias("silhouette"), F.count(F.lit(1)).alias("n_used"))


def _silhouettes(here: np.ndarray, own: np.ndarray, at: np.ndarray, member: np.ndarray) -> np.ndarray:
    """Silhouette of rows ``here`` of clusters ``own`` among all rows ``at``: 0 alone in a cluster, NaN without a position."""
    placed = ~np.isnan(at).any(axis=1)
    far = np.sqrt(sum((here[:, i, None] - at[None, placed, i]) ** 2 for i in range(at.shape[1])))
    total, sizes, row = far @ member[placed], member[placed].sum(axis=0), np.arange(len(here))
    with np.errstate(divide="ignore", invalid="ignore"):
        a = total[row, own] / (sizes[own] - 1)
        means = np.where(sizes > 0, total / sizes, np.inf)
        means[row, own] = np.inf
        b = means.min(axis=1)
        s = np.where((a == 0) & (b == 0), 0.0, (b - a) / np.maximum(a, b))
    return np.where(member.sum(axis=0)[own] <= 1, 0.0, s)


def _vectors(batch: pa.RecordBatch, dims: int) -> np.ndarray:
    """The columns _z0, _z1... of a batch, one row per coordinate."""
    return np.array([batch.column(f"_z{i}").to_numpy(zero_copy_only=False) for i in range(dims)])


def _nearest(z: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of and squared distance to each vector's nearest centre, ties to the lower index."""
    best, at = np.full(z.shape[1], np.inf), np.zeros(z.shape[1], dtype=np.int64)
    for j, c in enumerate(centres):
        far = sum((z[i] - c[i]) ** 2 for i in range(len(c)))
        at[far < best] = j
        np.minimum(best, far, out=best)
    return at, best


def _draw_starts(base: DataFrame, sizes: dict[int, int], seed: int, dims: int) -> dict[int, np.ndarray]:
    """k-means++ centres for each configuration, drawn from all rows of ``base``.

    Each step draws one row per configuration with a chance in proportion to
    its squared distance from the centres so far: every row draws an
    exponential waiting time at that rate, and the shortest wins. Where all
    rows lie on centres already, a configuration stays smaller.
    """
    centres: dict[int, list] = {cfg: [] for cfg in sizes}
    for step in range(max(sizes.values())):
        growing = {cfg: np.array(own) for cfg, own in centres.items() if len(own) == step < sizes[cfg]}
        if not growing:
            break

        def draw(batches: Iterable[pa.RecordBatch], growing=growing) -> Iterator[pa.RecordBatch]:
            first: dict[int, tuple] = {}
            for batch in batches:
                z = _vectors(batch, dims)
                draws = batch.column("_draws").flatten().to_numpy().reshape(-1, len(growing))
                for n, (cfg, own) in enumerate(growing.items()):
                    rate = _nearest(z, own)[1] if len(own) else np.ones(z.shape[1])
                    chance = (draws[:, n] % (1 << 53) + 1) / float((1 << 53) + 1)
                    waiting = np.divide(-np.log(chance), rate, out=np.full(len(rate), np.inf), where=rate > 0)
                    i = int(np.argmin(waiting)) if len(waiting) else -1
                    if i >= 0 and rate[i] > 0:
                        first[cfg] = min(first.get(cfg, (np.inf, [])), (float(waiting[i]), z[:, i].tolist()))
            found = [{"cfg": cfg, "waiting": w, "c": c} for cfg, (w, c) in first.items()]
            yield pa.RecordBatch.from_pylist(found, pa.schema([("cfg", pa.int32()), ("waiting", pa.float64()), ("c", pa.list_(pa.float64()))]))

        draws = F.array(*[F.xxhash64(F.lit(f"kmeans-start:{seed}:{step}"), "_id", F.lit(cfg)) for cfg in growing])
        nearest = base.withColumn("_draws", draws).drop("_id", "_h").mapInArrow(draw, "cfg int, waiting double, c array<double>")
        for r in nearest.groupBy("cfg").agg(F.min_by("c", F.struct("waiting", "c")).alias("c")).collect():
            centres[r.cfg].append(r.c)
    return {cfg: np.array(own).reshape(-1, dims) for cfg, own in centres.items()}


def _lloyd_step(base: DataFrame, centres: dict[int, np.ndarray], dims: int) -> DataFrame:
    """Members, their digest, summed squared distance and mean of each (cfg, cluster) with members."""
    columns = ["cfg", "cluster", "rows", "digest", "sse", *[f"s{i}" for i in range(dims)]]
    types = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.float64(), *[pa.float64()] * dims]

    def totals(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {cfg: np.zeros((dims + 1, len(own))) for cfg, own in centres.items()}
        counts = {cfg: np.zeros((2, len(own)), dtype=np.int64) for cfg, own in centres.items()}
        for batch in batches:
            vectors, hashes = _vectors(batch, dims), batch.column("_h").to_numpy()
            for at in range(0, len(hashes), BLOCK):
                z, h = vectors[:, at : at + BLOCK], hashes[at : at + BLOCK]
                for cfg, own in centres.items():
                    j, far = _nearest(z, own)
                    sums[cfg] += [np.bincount(j, v, len(own)) for v in (far, *z)]
                    counts[cfg] += [np.bincount(j, v, len(own)).astype(np.int64) for v in (None, h)]
        cells = [
            (cfg, j, *counts[cfg][:, j].tolist(), *sums[cfg][:, j].tolist())
            for cfg, own in centres.items() for j in range(len(own)) if counts[cfg][0, j]
        ]
        yield pa.RecordBatch.from_arrays([pa.array([c[i] for c in cells], t) for i, t in enumerate(types)], columns)

    schema = "cfg int, cluster int, rows long, digest long, sse double, " + ", ".join(f"s{i} double" for i in range(dims))
    rows = F.sum("rows")
    return base.drop("_id").mapInArrow(totals, schema).groupBy("cfg", "cluster").agg(
        rows.alias("rows"), F.bit_xor("digest").alias("digest"), F.sum("sse").alias("sse"),
        F.array(*[F.sum(f"s{i}") / rows for i in range(dims)]).alias("mean"),
    )


def multi_start_kmeans(
    points: DataFrame,
    ks: Sequence[int],
    starts: int,
    seed: int = 42,
    tol: float = 0.0,
    features: Sequence[str] = Z_FEATURES,
) -> dict[tuple[int, int], tuple[float, np.ndarray]]:
    """Lloyd's k-means for every (k, start) at once; {(k, start): (inertia, centres)}.

    The first column of ``points`` is a unique key. Every Lloyd step is one
    aggregation over the points for all configurations together: each task
    finds its points' nearest centres in every configuration (at most sum(ks) x
    starts centres) and sends one partial sum per cluster. A configuration is
    finished when no point changes its cluster, or no centre moves more than
    ``tol``. Empty clusters keep their previous centre.
    """
    spark, dims = points.sparkSession, len(features)
    known = points.select(F.col(points.columns[0]).alias("_id"), *[F.col(f).cast("double").alias(f"_z{i}") for i, f in enumerate(features)]).dropna(
        subset=[f"_z{i}" for i in range(dims)]
    )
    # Few bytes but much work a row: dealt over all cores. A block's sum of 40-bit hashes is exact as a double.
    base = known.withColumn("_h", F.shiftrightunsigned(F.xxhash64("_id"), 24)).repartition(max(2, spark.sparkContext.defaultParallelism), "_id").persist()
    try:
        names = dict(enumerate((k, s) for k in ks for s in range(starts)))
        configs = _draw_starts(base, {i: k for i, (k, _) in names.items()}, seed, dims)
        active = {cfg for cfg, own in configs.items() if len(own)}
        inertia: dict[int, float] = dict.fromkeys(configs, 0.0)
        members: dict[int, dict] = {}
        while active:
            found: dict[int, dict] = {cfg: {} for cfg in active}
            for r in _lloyd_step(base, {cfg: configs[cfg] for cfg in active}, dims).collect():
                found[r.cfg][r.cluster] = r
            for cfg, own in found.items():
                old = configs[cfg]
                configs[cfg] = np.array([own[j]["mean"] if j in own else old[j] for j in range(len(old))])
                inertia[cfg] = float(sum(r.sse for r in own.values()))
                now = {j: (r.rows, r.digest) for j, r in own.items()}
                if now == members.get(cfg) or np.max(np.abs(configs[cfg] - old), initial=0.0) <= tol:
                    active.discard(cfg)
                members[cfg] = now
        return {names[cfg]: (inertia[cfg], configs[cfg]) for cfg in configs}
    finally:
        base.unpersist()


def _membership(key: str) -> list[Column]:
    """Number and combined hash of a cluster's members; both stay when no member changes."""
    return [F.count(F.lit(1)).alias("rows"), F.bit_xor(F.xxhash64(key)).alias("digest")]


def best_start(fits: dict, k: int) -> tuple[float, np.ndarray]:
    """The least-inertia start for k (first start on ties)."""
    options = sorted((inertia, s) for (kk, s), (inertia, _) in fits.items() if kk == k)
    s = options[0][1]
    return fits[(k, s)]


def centres_frame(spark, centres: np.ndarray, features: Sequence[str] = Z_FEATURES) -> DataFrame:
    """k centres as a small DataFrame (cluster, features...)."""
    rows = [(i, *[float(v) for v in c]) for i, c in enumerate(centres)]
    schema = "cluster int, " + ", ".join(f"{f} double" for f in features)
    return spark.createDataFrame(rows, schema)


def lloyd_fixed_point(
    points: DataFrame, centres: DataFrame, features: Sequence[str] = Z_FEATURES
) -> tuple[DataFrame, DataFrame]:
    """Assign points to the nearest centre and recompute means until no point changes its cluster.

    The first column of ``points`` is a unique key. Each round is one grouped
    aggregate with k rows of output. Returns (assigned points, final means);
    clusters left empty are dropped.
    """
    current, members = centres, None
    while True:
        assigned = nearest_centre(points, current, "cluster", features, "cluster")
        means = assigned.groupBy("cluster").agg(*[F.avg(f).alias(f) for f in features], *_membership(points.columns[0])).collect()
        now = {r.cluster: (r.rows, r.digest) for r in means}
        if now == members:
            return assigned, current
        rows = [(r.cluster, *[r[f] for f in features]) for r in sorted(means, key=lambda r: r.cluster)]
        current = points.sparkSession.createDataFrame(rows, "cluster int, " + ", ".join(f"{f} double" for f in features))
        members = now


def renumber_by_first_feature(assigned: DataFrame, means: DataFrame, features: Sequence[str] = Z_FEATURES):
    """Number clusters 0..k-1 by ascending mean of the first feature (ties by old id)."""
    order = Window.orderBy(F.col(features[0]), F.col("cluster"))
    mapping = means.select(F.col("cluster").alias("_old"), (F.row_number().over(order) - 1).cast("int").alias("_new"))
    relabelled = (
        assigned.join(F.broadcast(mapping), assigned["cluster"] == mapping["_old"])
        .drop("cluster", "_old")
        .withColumnRenamed("_new", "cluster")
    )
    new_means = (
        means.join(F.broadcast(mapping), means["cluster"] == mapping["_old"])
        .drop("cluster", "_old")
        .withColumnRenamed("_new", "cluster")
    )
    return relabelled, new_means
