"""Hand-worked cases and brute-force comparisons for the operators."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from decimal import Decimal

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillroll.functions.numeric import elapsed_days, exact_mean_half_even, round_half_even
from tillroll.functions.risk import churn_prediction, risk_label
from tillroll.functions.segments import segment_column
from tillroll.operators import churn, cleaning, clustering, metrics, neighbours, rfm
from tillroll.operators.cleaning import clean_lines, cleaning_funnel
from tillroll.operators.neighbours import k_nearest
from tillroll.operators.ordering import numbered, with_position, with_running_totals
from tillroll.operators.quantiles import exact_quantiles, quantile_column_name
from tillroll.plans.cleaning import anomaly_counts
from tillroll.plans.scenarios import fixed_scale_scores
from tillroll.sources.tables import INVOICE_LINE_SCHEMA

# Invented invoice lines covering each cleaning rule: a repeated line, a line
# without description, lower- and upper-case cancellations, a guest sale, zero
# quantity and zero price.
HAND_LINES = [
    ("1001", "A", "Mug", 2, "2024-01-01 10:00:00", "2.50", 1, "France"),
    ("1001", "A", "Mug", 2, "2024-01-01 10:00:00", "2.50", 1, "France"),
    ("1001", "B", "Lamp", 1, "2024-01-01 10:00:00", "10.00", 1, "France"),
    ("1002", "A", "Mug", 4, "2024-03-31 18:00:00", "2.50", 1, "France"),
    ("1003", "B", None, 3, "2024-01-02 09:00:00", "10.00", 2, "Spain"),
    ("1004", "A", "Mug", 8, "2024-01-02 09:01:00", "2.50", 3, "Spain"),
    ("c1005", "D", "Rug", 1, "2024-04-01 09:00:00", "40.00", 4, "France"),
    ("C1006", "A", "Mug", -2, "2024-04-05 12:00:00", "2.50", 1, "France"),
    ("1007", "A", "Mug", 1, "2024-02-01 12:00:00", "2.50", None, "France"),
    ("1008", "B", "Lamp", 0, "2024-02-01 12:00:00", "10.00", 2, "Spain"),
    ("1009", "B", "Lamp", 1, "2024-02-01 12:00:00", "0.00", 2, "Spain"),
]


@pytest.fixture(scope="module")
def hand_raw(spark):
    rows = [
        (a, b, c, d, dt.datetime.fromisoformat(e), Decimal(f), g, h) for a, b, c, d, e, f, g, h in HAND_LINES
    ]
    return spark.createDataFrame(rows, INVOICE_LINE_SCHEMA)


def test_cleaning_funnel_hand_lines(hand_raw):
    got = {r.step: r.rows for r in cleaning_funnel(hand_raw).collect()}
    assert got == {"raw": 11, "no_customer": 1, "cancelled": 1, "not_positive": 2, "duplicate": 1, "clean": 6}


def test_clean_lines_keep_lowercase_cancellation_and_null_description(hand_raw):
    clean = clean_lines(hand_raw).collect()
    assert len(clean) == 6
    assert {r.invoice_no for r in clean} == {"1001", "1002", "1003", "1004", "c1005"}
    assert sum(r.total_amount for r in clean) == Decimal("115.000")
    mug = [r for r in clean if r.invoice_no == "1004"][0]
    assert (mug.year_month, mug.day_of_week, mug.hour) == ("2024-01", 1, 9)


def test_lines_are_dealt_out_before_copies_are_collapsed(hand_raw, capsys):
    for job in (clean_lines(hand_raw), cleaning_funnel(hand_raw)):
        job.explain()
        where_read = capsys.readouterr().out.rsplit("Exchange", 1)[1]
        assert "Scan" in where_read and "Aggregate" not in where_read


def test_more_lines_are_dealt_to_more_tasks(spark, hand_raw, monkeypatch):
    lines = hand_raw.limit(1).crossJoin(spark.range(100)).withColumn("quantity", F.col("id")).drop("id")
    monkeypatch.setattr(cleaning, "LINES_PER_TASK", 5)
    dealt = cleaning.with_copies_together(lines.union(lines))
    assert dealt.rdd.getNumPartitions() == 40
    assert cleaning.dedupe_lines(lines.union(lines)).count() == 100


@pytest.mark.parametrize("hashes", [0, 1000])
def test_stored_lines_are_found_by_all_columns(spark, hand_raw, monkeypatch, hashes):
    monkeypatch.setattr(cleaning, "BROADCAST_HASHES", hashes)
    lines = hand_raw.distinct().crossJoin(spark.createDataFrame([("a", None), (None, "a")], "x string, y string"))
    lines = lines.select(*[{"stock_code": F.col("x"), "description": F.col("y")}.get(c, F.col(c)).alias(c) for c in hand_raw.columns])
    # These hash alike, as a hash passes over nulls.
    stored = lines.where("description is null")
    fresh = cleaning.lines_not_in(lines, stored)
    assert sorted(map(str, fresh.collect())) == sorted(map(str, lines.where("stock_code is null").collect())) != []


def test_anomalies_are_counted_where_copies_meet(spark, hand_raw, tmp_path, capsys):
    hand_raw.write.parquet(str(tmp_path / "invoice_lines.parquet"))
    counts = anomaly_counts(spark, str(tmp_path))
    assert tuple(counts.first()) == (1, 1, 1, 1)
    counts.explain()
    assert "Aggregate" not in capsys.readouterr().out.rsplit("Exchange", 1)[1]


def test_rfm_metrics_hand_lines(hand_raw):
    metrics_rows = {r.customer_id: r for r in rfm.rfm_metrics(clean_lines(hand_raw)).collect()}
    assert {c: (r.recency, r.frequency, float(r.monetary)) for c, r in metrics_rows.items()} == {
        1: (1, 2, 25.0),
        2: (91, 1, 30.0),
        3: (90, 1, 20.0),
        4: (1, 1, 40.0),
    }
    table = {r.customer_id: r for r in rfm.build_rfm_table(clean_lines(hand_raw)).collect()}
    assert [table[c].churn for c in (1, 2, 3, 4)] == [0, 1, 0, 0]


def test_elapsed_days_floors_elapsed_time(spark):
    df = spark.createDataFrame(
        [
            (dt.datetime(2024, 1, 1, 18), dt.datetime(2024, 1, 3, 9)),
            (dt.datetime(2024, 6, 30, 1), dt.datetime(2024, 6, 30, 0)),
            (dt.datetime(2024, 3, 30, 12), dt.datetime(2024, 3, 31, 12)),
        ],
        "a timestamp_ntz, b timestamp_ntz",
    )
    assert [r[0] for r in df.select(elapsed_days(F.col("a"), F.col("b"))).collect()] == [1, -1, 1]


def test_mean_is_rounded_once(spark):
    cases = [("0.125", 5, "0.02"), ("0.175", 5, "0.04"), ("10.000", 3, "3.33"), ("1.000", 0, None)]
    # Rounding at seven decimals first would lift 0.3449999999... to 0.345 and on to 0.34 or 0.35.
    cases.append(("344999.999", 1_000_000, "0.34"))
    rows = spark.createDataFrame([(Decimal(t).quantize(Decimal("0.001")), n) for t, n, _ in cases], "t decimal(38,3), n long")
    got = [r[0] for r in rows.select(exact_mean_half_even(F.col("t"), F.col("n"))).collect()]
    assert got == [e and Decimal(e) for _, _, e in cases]


def scores_of(spark, frequencies: list[int]) -> list[tuple[int, int]]:
    """f_score and m_score of customers 0, 1, ... whose monetary value falls as their frequency rises."""
    rows = [(i, 1, f, Decimal(-f)) for i, f in enumerate(frequencies)]
    customers = spark.createDataFrame(rows, "customer_id long, recency long, frequency long, monetary decimal(38,3)")
    return [(r.f_score, r.m_score) for r in rfm.add_scores(customers).orderBy("customer_id").collect()]


def test_rank_scores_follow_qcut_on_ranks(spark):
    got = scores_of(spark, list(range(1, 8)))
    assert got == [(1, 5), (1, 5), (2, 4), (3, 3), (4, 2), (5, 1), (5, 1)]
    assert [f for f, _ in scores_of(spark, [3] * 7)] == [1, 1, 2, 3, 4, 5, 5]
    assert scores_of(spark, [4]) == [(1, 1)]


def test_recency_scores_close_bins_on_the_right(spark):
    metrics_df = spark.createDataFrame(
        [(i, r, 1, Decimal("1.000"), None) for i, r in enumerate([10, 20, 30, 40, 50, 60])],
        "customer_id long, recency long, frequency long, monetary decimal(38,3), last_purchase timestamp_ntz",
    )
    got = {r.customer_id: r.r_score for r in rfm.add_scores(metrics_df).collect()}
    assert [got[i] for i in range(6)] == [5, 5, 4, 3, 2, 1]


def test_segment_cells_over_all_score_triples(spark):
    triples = list(itertools.product(range(1, 6), repeat=3))
    df = spark.createDataFrame(triples, "r int, f int, m int")
    counts = {
        r[0]: r[1]
        for r in df.groupBy(segment_column(F.col("r"), F.col("f"), F.col("m")).alias("s")).count().collect()
    }
    assert counts == {
        "Champions": 20,
        "Loyal Customers": 36,
        "Potential Loyalists": 18,
        "Recent Customers": 8,
        "Promising": 4,
        "Need Attention": 7,
        "About to Sleep": 12,
        "At Risk": 13,
        "Hibernating": 4,
        "Others": 3,
    }


def test_risk_bands_and_predictions(spark):
    probs = [0.30, 0.30004, 0.3001, 0.49996, 0.5, 0.60, 0.6001, None]
    df = spark.createDataFrame([(p,) for p in probs], "p double")
    got = df.select(risk_label(F.col("p")), churn_prediction(F.col("p"))).collect()
    assert [r[0] for r in got] == [
        "Low Risk", "Low Risk", "Medium Risk", "Medium Risk", "Medium Risk", "Medium Risk", "High Risk", None
    ]
    assert [r[1] for r in got] == [0, 0, 0, 0, 1, 1, 1, None]


def test_fixed_scale_scores(spark):
    df = spark.createDataFrame(
        [(1, 60, 10, Decimal("500")), (2, 73, 1, Decimal("10")), (3, 365, 100, Decimal("20000")), (4, 0, 5, None)],
        "scenario_id long, recency long, frequency long, monetary decimal(12,2)",
    )
    got = {r.scenario_id: (r.valid, r.r_score, r.f_score, r.m_score) for r in fixed_scale_scores(df).collect()}
    assert got == {1: (True, 5, 2, 1), 2: (True, 4, 1, 1), 3: (True, 1, 5, 5), 4: (False, None, None, None)}


def test_round_half_even_matches_numpy(spark):
    values = [0.125, 1.015, 2.675, -0.125, 0.005, 123.455]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(round_half_even(F.col("v"), 2)).collect()]
    assert got == [float(np.round(v, 2)) for v in values]


def test_positions_do_not_depend_on_partitioning(spark):
    random.seed(7)
    rows = [(i, random.randint(0, 5)) for i in range(500)]
    expected = {k: i + 1 for i, (k, _) in enumerate(sorted(rows, key=lambda r: (r[1], r[0])))}
    for parts in (1, 3, 8):
        df = spark.createDataFrame(rows, "k long, v long").repartition(parts)
        got = {r.k: r.pos for r in with_position(df, [F.col("v"), F.col("k")], "pos", num_slices=parts + 2).collect()}
        assert got == expected


def test_running_totals_match_cumsum(spark):
    random.seed(3)
    rows = [(i, random.randint(-3, 9)) for i in range(300)]
    df = spark.createDataFrame(rows, "k long, v long")
    got = {r.k: (r.cum, r.pos) for r in with_running_totals(df, [F.col("v").desc(), F.col("k")], {"cum": F.col("v")}, "pos").collect()}
    ordered = sorted(rows, key=lambda r: (-r[1], r[0]))
    cum = np.cumsum([v for _, v in ordered])
    assert got == {k: (int(c), i + 1) for i, ((k, _), c) in enumerate(zip(ordered, cum))}


def test_exact_quantiles_match_numpy(spark):
    random.seed(11)
    rows = [(g, float(random.choice([random.random() * 100, 5.0]))) for g in ("a", "b") for _ in range(97)]
    rows.append(("a", None))
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.0, 0.25, 0.5, 0.99, 1.0]
    got = {r.g: r for r in exact_quantiles(df, "v", probs, group_by=["g"]).collect()}
    for g in ("a", "b"):
        vals = np.array([v for k, v in rows if k == g and v is not None])
        for p in probs:
            assert got[g][quantile_column_name(p)] == pytest.approx(float(np.quantile(vals, p)), rel=1e-12)


def test_population_standardisation(spark):
    df = spark.createDataFrame([(float(v),) for v in (0, 1, 4, 6)], "log_recency double")
    z = clustering.standardize(df, ["log_recency"]).collect()
    std = np.std([0, 1, 4, 6])
    assert std == pytest.approx(2.3848, abs=1e-4)
    assert [r.z_log_recency for r in z] == pytest.approx([(v - 2.75) / std for v in (0, 1, 4, 6)])


def test_silhouette_plain_euclidean(spark):
    df = spark.createDataFrame(
        [(1, 0, 0.0), (2, 0, 1.0), (3, 1, 4.0), (4, 1, 6.0)], "customer_id long, cluster int, x double"
    )
    got = clustering.silhouette(df, "customer_id", "cluster", ["x"]).first()
    assert got.silhouette == pytest.approx(0.6537, abs=1e-4)
    assert got.n_used == 4


def test_cluster_names(spark):
    two = spark.createDataFrame(
        [(0, 10, 9, 900.0), (1, 200, 1, 10.0)], "cluster int, recency long, frequency long, monetary double"
    )
    assert {r.cluster: r.cluster_name for r in clustering.cluster_names(two).collect()} == {
        0: "Loyalists",
        1: "Lost / Hibernating",
    }
    four = spark.createDataFrame(
        [(i, 10 * (i + 1), 10 - i, 100.0 - i) for i in range(4)],
        "cluster int, recency long, frequency long, monetary double",
    )
    assert sorted(r.cluster_name for r in clustering.cluster_names(four).collect()) == sorted(
        ["Champions", "Loyalists", "At Risk", "Lost / Hibernating"]
    )


def test_auc_average_precision_and_confusion(spark):
    df = spark.createDataFrame([(0.1, 0), (0.4, 0), (0.35, 1), (0.8, 1)], "score double, label int")
    got = metrics.auc_and_ap(df).first()
    assert got.roc_auc == pytest.approx(0.75)
    assert got.average_precision == pytest.approx(0.8333, abs=1e-4)
    cells = {(r.actual, r.predicted): r.rows for r in metrics.confusion_matrix(metrics.confusion_counts(df)).collect()}
    assert cells == {(0, 0): 2, (0, 1): 0, (1, 0): 1, (1, 1): 1}


def test_stratified_split_quotas(spark):
    rows = [(i, 1 if i < 70 else 0) for i in range(100)]
    df = spark.createDataFrame(rows, "customer_id long, churn int")
    split = churn.stratified_split(df, seed=42)
    counts = {(r.churn, r.split): r[2] for r in split.groupBy("churn", "split").count().collect()}
    assert counts[(1, "test")] == 14 and counts[(0, "test")] == 6
    again = {r.customer_id: r.split for r in churn.stratified_split(df.repartition(5), seed=42).collect()}
    assert again == {r.customer_id: r.split for r in split.collect()}


def test_smote_adds_rows_between_minority_rows(spark):
    random.seed(5)
    rows = [(i, 0, [random.random(), random.random()]) for i in range(20)]
    rows += [(100 + i, 1, [5 + random.random(), 5 + random.random()]) for i in range(8)]
    df = spark.createDataFrame(rows, "customer_id long, churn int, features array<double>")
    out = churn.smote(df, seed=42).collect()
    new = [r for r in out if r.synthetic]
    assert len(new) == 12 and all(r.churn == 1 and r.customer_id is None for r in new)
    minority = np.array([r[2] for r in rows if r[1] == 1])
    nearest = {i: np.argsort(((minority - x) ** 2).sum(axis=1))[1:6] for i, x in enumerate(minority)}

    def lies_between(new: np.ndarray, x: np.ndarray, other: np.ndarray) -> bool:
        share = (new - x) / (other - x)
        return share.max() - share.min() < 1e-9 and -1e-9 <= share[0] < 1

    for r in new:
        assert any(lies_between(np.array(r.features), minority[i], minority[j]) for i, near in nearest.items() for j in near)
    with pytest.raises(ValueError):
        churn.smote(df.where("customer_id not in (105, 106, 107)"), seed=42)


def test_k_nearest_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    lines = np.column_stack([np.arange(40.0), np.zeros(40), np.ones(40)])
    X = np.vstack([rng.normal(size=(150, 3)), np.zeros((30, 3)), lines, [[900.0, 0, 0]]])
    df = spark.createDataFrame([(i, [float(v) for v in X[i]]) for i in range(len(X))], "id long, f array<double>")
    found = {(r.id, r["rank"]): (r.neighbour, r.distance) for r in k_nearest(df, "id", "f", 5, leaf=6).collect()}
    assert len(found) == 5 * len(X)
    for i in range(len(X)):
        d = np.sqrt(((X - X[i]) ** 2).sum(axis=1))
        best = sorted((d[j], j) for j in range(len(X)) if j != i)[:5]
        assert [found[(i, r)][1] for r in range(1, 6)] == pytest.approx([b[0] for b in best])
        assert [found[(i, r)][0] for r in range(1, 6)] == [b[1] for b in best]
    some = k_nearest(df, "id", "f", 5, seekers=df.where("id in (3, 170)")).collect()
    assert {(r.id, r["rank"]): (r.neighbour, r.distance) for r in some} == {k: v for k, v in found.items() if k[0] in (3, 170)}
    few = k_nearest(df.where("id < 3"), "id", "f", 5)
    assert few.count() == 6 and k_nearest(df.limit(0), "id", "f").isEmpty()


def test_neighbour_search_compares_each_row_with_few_others(spark):
    def boxes_per_row(n: int) -> float:
        x = np.random.default_rng(n).normal(size=(n, 3)).tolist()
        vectors = spark.createDataFrame([(i, [i], v) for i, v in enumerate(x)], "vector long, ids array<long>, at array<double>")
        levels, placed = neighbours.box_tree(vectors, 3, leaf=32)
        return neighbours.visited_boxes(placed, placed, levels, 3, k=5).count() / n

    assert boxes_per_row(5000) < 2 * boxes_per_row(500)


def test_customer_sample_is_seeded(spark, tables_dirs):
    from tillroll.plans.customers import customer_sample, customer_table

    tables = tables_dirs["sf0.001"]
    n = customer_table(spark, tables).count()
    a = {r.customer_id for r in customer_sample(spark, tables, n=50, seed=42).collect()}
    b = {r.customer_id for r in customer_sample(spark, tables, n=50, seed=42).collect()}
    c = {r.customer_id for r in customer_sample(spark, tables, n=50, seed=7).collect()}
    assert len(a) == min(50, n) and a == b and a != c
    assert customer_sample(spark, tables, n=10 * n, seed=42).count() == n


def test_a_clustering_step_sends_one_row_per_task_and_cluster(spark):
    rng = np.random.default_rng(7)
    z = rng.normal(size=(5000, 2))
    centres = {0: z[:2], 1: z[2:5]}
    base = spark.createDataFrame([(i, i, *map(float, p)) for i, p in enumerate(z)], "_id long, _h long, _z0 double, _z1 double").repartition(2)
    step = clustering._lloyd_step(base, centres, 2)
    found = {(r["cfg"], r["cluster"]): r for r in step.collect()}
    for cfg, own in centres.items():
        far = ((z[:, None] - own) ** 2).sum(axis=2)
        nearest = far.argmin(axis=1)
        for j in range(len(own)):
            r, members = found[cfg, j], nearest == j
            assert (r.rows, r.sse) == (members.sum(), pytest.approx(far[members, j].sum()))
            assert r.mean == pytest.approx(z[members].mean(axis=0))
    # The points themselves are not repeated for every configuration.
    assert "Generate" not in step._jdf.queryExecution().executedPlan().toString()


def test_silhouette_leaves_out_rows_without_a_position(spark):
    rows = [(1, 0, 0.0), (2, 0, 1.0), (3, 1, 4.0), (4, 1, 6.0), (5, 0, None)]
    df = spark.createDataFrame(rows, "customer_id long, cluster int, x double")
    got = clustering.silhouette(df, "customer_id", "cluster", ["x"]).first()
    assert (got.silhouette, got.n_used) == (pytest.approx(0.6537, abs=1e-4), 5)
    assert clustering.silhouette(df.where("cluster = 0"), "customer_id", "cluster", ["x"]).first().silhouette is None


def test_rows_are_numbered_in_stored_order_without_moving(spark, tmp_path, capsys):
    spark.range(1000, numPartitions=7).write.parquet(str(tmp_path / "rows"))
    rows = spark.read.parquet(str(tmp_path / "rows"))
    placed = numbered(rows, "place")
    assert [r.place for r in placed.collect()] == list(range(1, 1001))
    assert placed.select("id").collect() == rows.collect()


def test_funnel_from_written_clean_lines(hand_raw):
    from tillroll.operators.cleaning import cleaning_funnel_from_clean

    got = {r.step: r.rows for r in cleaning_funnel_from_clean(hand_raw, clean_lines(hand_raw)).collect()}
    assert got == {r.step: r.rows for r in cleaning_funnel(hand_raw).collect()}


def test_training_without_label_source_and_reload(spark, tables_dirs, tmp_path):
    from tillroll.operators import churn as churn_ops
    from tillroll.plans.churn import churn_feature_table, train_and_evaluate

    tables = tables_dirs["sf0.001"]
    features = ["frequency", "monetary", "f_score", "m_score", "log_frequency", "log_monetary"]
    path = str(tmp_path / "model")
    result = train_and_evaluate(
        spark, tables, params={"maxIter": 5}, features=features, resample_within_folds=True, model_dir=path
    )
    assert len(result["cv"]) == 5 and all(0.0 <= a <= 1.0 for a in result["cv"])
    model = churn_ops.load_model(path)
    assert churn_ops.model_features(model) == features
    rows = churn_feature_table(spark, tables, features)
    first = {r.customer_id: r.churn_prob for r in churn_ops.predict(result["model"], rows).collect()}
    again = {r.customer_id: r.churn_prob for r in churn_ops.predict(model, rows).collect()}
    assert first == again and all(0.0 <= p <= 1.0 for p in first.values())
    with pytest.raises(churn_ops.MissingFeaturesError, match="monetary"):
        churn_ops.predict(model, rows.drop("monetary"))


@settings(max_examples=8, deadline=None)
@given(st.integers(min_value=2, max_value=400))
def test_rank_scores_match_pandas_qcut(spark, n):
    import pandas as pd

    ranks = pd.Series(range(1, n + 1)).rank(method="first")
    expected = (pd.qcut(ranks, 5, labels=False) + 1).tolist()
    assert [f for f, _ in scores_of(spark, list(range(1, n + 1)))] == expected
