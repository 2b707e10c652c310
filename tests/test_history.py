"""Customers over time: later sales change nothing earlier, and forecasts are worth having."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillroll.operators import forecasts, history
from tillroll.operators.cleaning import clean_lines
from tillroll.operators.metrics import auc_and_ap
from tillroll.plans.history import churn_backtest, customer_value_forecast
from tillroll.session import materialize
from tillroll.sources.tables import invoice_lines

TEST_DATE = dt.date(2025, 9, 1)


@pytest.fixture(scope="module")
def raw(spark, tables_dirs):
    return invoice_lines(spark, tables_dirs["sf0.01"])


@pytest.fixture(scope="module")
def past_and_test(raw):
    return forecasts.past_and_test(materialize(history.customer_history(clean_lines(raw))))


@pytest.fixture(scope="module")
def changed(raw):
    """Sales after the test date as they might also have been: half of them missing, the rest larger."""
    late = F.col("invoice_date") >= F.lit(TEST_DATE)
    last_days = F.col("invoice_date") >= F.lit(dt.date(2025, 12, 1))
    kept = raw.where(~late | last_days | (F.col("customer_id") % 2 == 0))
    return kept.withColumn("quantity", F.when(late, F.col("quantity") * 7).otherwise(F.col("quantity")))


def test_later_lines_leave_earlier_snapshots_alone(raw, changed):
    seen = [c for c in history.HISTORY_COLUMNS if c not in ("next_revenue", "churned")]
    before, after = (
        history.customer_history(clean_lines(lines)).where(F.col("snapshot") <= F.lit(TEST_DATE)).select(seen)
        for lines in (raw, changed)
    )
    assert before.exceptAll(after).isEmpty() and after.exceptAll(before).isEmpty()
    assert before.count() > 5000


def test_later_lines_leave_forecasts_alone(past_and_test, changed):
    past, test = past_and_test
    again_past, again_test = forecasts.past_and_test(materialize(history.customer_history(clean_lines(changed))))
    assert test.first().snapshot == again_test.first().snapshot == TEST_DATE
    for fit, apply, column in [
        (forecasts.fit_churn, forecasts.churn_probability, "churn_prob"),
        (forecasts.fit_revenue, forecasts.predicted_revenue, "predicted_revenue"),
    ]:
        first = {r.customer_id: r[column] for r in apply(fit(past), test).collect()}
        again = {r.customer_id: r[column] for r in apply(fit(again_past), again_test).collect()}
        assert first == pytest.approx(again, rel=1e-9) and min(first.values()) >= 0


def test_moves_add_up_to_the_previous_segment_sizes(spark, tables_dirs):
    table = materialize(history.customer_history(clean_lines(invoice_lines(spark, tables_dirs["sf0.001"]))))
    sizes = {(r.snapshot, r.segment): r["count"] for r in table.groupBy("snapshot", "segment").count().collect()}
    snapshots = sorted({s for s, _ in sizes})
    moved = history.segment_moves(table).groupBy("snapshot", "from_segment").agg(F.sum("customers").alias("n"), F.sum("share").alias("share"))
    for r in moved.collect():
        assert r.share == pytest.approx(1)
        if r.from_segment != "New":
            assert r.n == sizes[snapshots[snapshots.index(r.snapshot) - 1], r.from_segment]


def test_churn_backtest_ranks_about_as_well_as_recency(spark, tables_dirs, past_and_test, tmp_path):
    predicted = churn_backtest(spark, tables_dirs["sf0.01"], out_dir=str(tmp_path))
    plain = auc_and_ap(past_and_test[1], "recency", "churned").first().roc_auc
    stored = spark.read.parquet(f"{tmp_path}/churn_backtest/*/evaluation").first()
    assert stored.roc_auc == auc_and_ap(predicted, "churn_prob", "churned").first().roc_auc > plain - 0.03
    assert predicted.where("churn_prob not between 0 and 1").isEmpty()


def test_value_forecast_ranks_as_well_as_past_spending(spark, tables_dirs, past_and_test):
    forecast = customer_value_forecast(spark, tables_dirs["sf0.01"]).join(past_and_test[1].select("customer_id", "monetary"), "customer_id")
    fifth = forecast.count() // 5
    best = [forecast.orderBy(F.desc(by)).limit(fifth).agg(F.sum("next_revenue")).first()[0] for by in ("predicted_revenue", "monetary")]
    assert best[0] >= best[1]


def test_nothing_to_learn_from_is_an_error(spark, tables_dirs):
    lines = clean_lines(invoice_lines(spark, tables_dirs["sf0.001"]))
    for months, message in [(1, "no snapshot has a known outcome"), (5, "no snapshot lies 90 days")]:
        early = lines.where(F.col("invoice_date") < F.add_months(F.lit(dt.date(2023, 12, 1)), months))
        with pytest.raises(ValueError, match=message):
            forecasts.past_and_test(history.customer_history(early))
