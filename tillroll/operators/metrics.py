"""Binary classification metrics over (score, label) rows, as DataFrames.

Rows are first counted per distinct score (a partial aggregation), then running
positive and negative counts are taken in descending score order through
range-partitioned slices. Equal scores form one threshold. From that table:

- ROC curve: one point per distinct score plus the origin.
- ROC-AUC: the chance that a random positive outscores a random negative, ties
  counting one half; computed exactly from integer counts.
- Average precision: the step sum of (change in recall) x precision, without
  interpolation (not the trapezoid ``areaUnderPR``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numeric import round_half_even
from tillroll.operators.ordering import with_running_totals


def score_thresholds(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Distinct scores, descending, with per-score and running label counts.

    Columns: threshold, pos, neg, cum_pos, cum_neg, point_no (1-based).
    """
    counts = scored.groupBy(F.col(score).alias("threshold")).agg(
        F.count_if(F.col(label) == 1).alias("pos"),
        F.count_if(F.col(label) == 0).alias("neg"),
    )
    return with_running_totals(
        counts,
        [F.col("threshold").desc()],
        {"cum_pos": F.col("pos"), "cum_neg": F.col("neg")},
        position="point_no",
    )


def roc_curve(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """(point_no, threshold, fpr, tpr): the origin, then one point per distinct score."""
    table = score_thresholds(scored, score, label)
    totals = table.agg(F.sum("pos").alias("_P"), F.sum("neg").alias("_N"))
    big_p = totals.select("_P").scalar()
    big_n = totals.select("_N").scalar()
    points = table.select(
        F.col("point_no").cast("int").alias("point_no"),
        F.col("threshold").cast("double").alias("threshold"),
        F.try_divide(F.col("cum_neg").cast("double"), big_n.cast("double")).alias("fpr"),
        F.try_divide(F.col("cum_pos").cast("double"), big_p.cast("double")).alias("tpr"),
    )
    origin = table.sparkSession.createDataFrame(
        [(0, None, 0.0, 0.0)], "point_no int, threshold double, fpr double, tpr double"
    )
    return origin.unionByName(points)


def auc_and_ap(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """One row: positives, negatives, roc_auc and average_precision (unrounded).

    roc_auc is null when either label is absent; average_precision is null
    when no row is positive.
    """
    table = score_thresholds(scored, score, label)
    table = table.withColumn("_N", table.agg(F.sum("neg")).scalar())
    # Twice the count of (positive, negative) pairs won, ties counting one: exact integers.
    won2 = F.col("pos") * (F.lit(2) * (F.col("_N") - F.col("cum_neg")) + F.col("neg"))
    precision = F.col("cum_pos").cast("double") / (F.col("cum_pos") + F.col("cum_neg")).cast("double")
    agg = table.agg(
        F.sum("pos").alias("positives"),
        F.sum("neg").alias("negatives"),
        F.sum(won2.cast("decimal(38,0)")).alias("_won2"),
        F.sum(F.col("pos").cast("double") * precision).alias("_ap_num"),
    )
    return agg.select(
        F.col("positives").cast("long").alias("positives"),
        F.col("negatives").cast("long").alias("negatives"),
        F.when(
            (F.col("positives") > 0) & (F.col("negatives") > 0),
            F.col("_won2").cast("double")
            / (F.lit(2.0) * F.col("positives").cast("double") * F.col("negatives").cast("double")),
        ).alias("roc_auc"),
        F.when(F.col("positives") > 0, F.col("_ap_num") / F.col("positives").cast("double")).alias(
            "average_precision"
        ),
    )


def confusion_counts(scored: DataFrame, score: str = "score", label: str = "label", cut: float = 0.5) -> DataFrame:
    """One row: tn, fp, fn, tp at the cut (predict 1 when score >= cut)."""
    pred = F.col(score) >= F.lit(cut)
    actual = F.col(label) == 1
    return scored.agg(
        F.count_if(~actual & ~pred).alias("tn"),
        F.count_if(~actual & pred).alias("fp"),
        F.count_if(actual & ~pred).alias("fn"),
        F.count_if(actual & pred).alias("tp"),
    )


def confusion_matrix(counts: DataFrame) -> DataFrame:
    """The four (actual, predicted, rows) cells from ``confusion_counts``."""
    cells = [(0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp")]
    return counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(a).cast("int").alias("actual"),
                        F.lit(p).cast("int").alias("predicted"),
                        F.col(c).cast("long").alias("rows"),
                    )
                    for a, p, c in cells
                ]
            )
        )
    )


def _ratio0(num, den):
    """num / den as double, 0 when den is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def classification_report(counts: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per class, accuracy, macro and weighted means."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    total = tn + fp + fn + tp
    p1, r1 = _ratio0(tp, tp + fp), _ratio0(tp, tp + fn)
    p0, r0 = _ratio0(tn, tn + fn), _ratio0(tn, tn + fp)
    f1_1 = _ratio0(F.lit(2.0) * p1 * r1, p1 + r1)
    f1_0 = _ratio0(F.lit(2.0) * p0 * r0, p0 + r0)
    s1, s0 = tp + fn, tn + fp
    w1, w0 = _ratio0(s1, total), _ratio0(s0, total)

    def row(label, precision, recall, f1, support):
        return F.struct(
            F.lit(label).alias("label"),
            precision.cast("double").alias("precision"),
            recall.cast("double").alias("recall"),
            f1.cast("double").alias("f1"),
            support.cast("long").alias("support"),
        )

    rows = [
        row("0", p0, r0, f1_0, s0),
        row("1", p1, r1, f1_1, s1),
        row("accuracy", F.lit(None), F.lit(None), _ratio0(tn + tp, total), total),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, total),
        row("weighted avg", p0 * w0 + p1 * w1, r0 * w0 + r1 * w1, f1_0 * w0 + f1_1 * w1, total),
    ]
    return counts.select(F.inline(F.array(*rows)))


def rounded(col: str, digits: int = 4):
    """Column ``col`` rounded half to even at ``digits`` decimals, keeping its name."""
    return round_half_even(F.col(col), digits).alias(col)
