"""The streaming sink: cross-batch dedupe, late lines, and replayed batches."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tillroll.operators.cleaning import clean_lines
from tillroll.sources.tables import INVOICE_LINE_SCHEMA
from tillroll.streaming.ingest import (
    InvoiceLineSink,
    clean_lines_table,
    committed_attempts,
    customer_metrics_table,
    monthly_revenue_table,
)


def _line(inv, code, qty, when, price, cust, desc="Mug", country="France"):
    return (inv, code, desc, qty, dt.datetime.fromisoformat(when), Decimal(price), cust, country)


# Invented batches: batch 1 repeats a line of batch 0, brings a line dated a
# year earlier (late) and a cancellation; batch 2 repeats within itself and
# carries a line without a date.
BATCHES = [
    [
        _line("1", "A", 2, "2024-05-01 10:00:00", "2.50", 7),
        _line("1", "B", 1, "2024-05-01 10:00:00", "4.00", 7),
        _line("2", "A", 3, "2024-06-02 11:00:00", "2.50", 8),
    ],
    [
        _line("1", "A", 2, "2024-05-01 10:00:00", "2.50", 7),
        _line("0", "C", 5, "2023-05-01 09:00:00", "1.00", 8),
        _line("C3", "A", -1, "2024-06-03 11:00:00", "2.50", 8),
    ],
    [
        _line("4", "D", 1, "2024-07-01 12:00:00", "9.99", 9),
        _line("4", "D", 1, "2024-07-01 12:00:00", "9.99", 9),
        ("5", "E", "Lamp", 1, None, Decimal("3.00"), 9, "Spain"),
    ],
]


def test_sink_matches_batch_cleaning_and_survives_replay(spark, tmp_path):
    out = str(tmp_path / "out")
    sink = InvoiceLineSink(out, monthly=True, customers=True, buckets=4)
    frames = [spark.createDataFrame(rows, INVOICE_LINE_SCHEMA) for rows in BATCHES]
    sink(frames[0], 0)
    sink(frames[1], 1)
    sink(frames[1], 1)  # replay of batch 1, as after a failure before its commit
    sink(frames[2], 2)
    everything = spark.createDataFrame([r for rows in BATCHES for r in rows], INVOICE_LINE_SCHEMA)
    expected = clean_lines(everything)
    assert_same_rows(clean_lines_table(spark, out), expected.collect())
    monthly = expected.where(F.col("year_month").isNotNull()).groupBy("year_month").agg(
        F.sum("total_amount").cast("decimal(38,3)")
    )
    assert_same_rows(monthly_revenue_table(spark, out), monthly.collect())
    metrics = {r.customer_id: (r.frequency, r.monetary) for r in customer_metrics_table(spark, out).collect()}
    assert metrics == {7: (1, Decimal("9.000")), 8: (2, Decimal("12.500")), 9: (2, Decimal("12.990"))}


def test_summary_tables_hold_current_rows_after_every_batch(spark, tmp_path):
    out = str(tmp_path / "out")
    sink = InvoiceLineSink(out, monthly=True, customers=True, buckets=64)
    seen = []
    for k, rows in enumerate(BATCHES):
        sink(spark.createDataFrame(rows, INVOICE_LINE_SCHEMA), k)
        seen += rows
        lines = clean_lines(spark.createDataFrame(seen, INVOICE_LINE_SCHEMA))
        months = lines.where("year_month is not null").groupBy("year_month").agg(F.sum("total_amount").cast("decimal(38,3)"))
        assert_same_rows(monthly_revenue_table(spark, out), months.collect())
        customers = lines.groupBy("customer_id").agg(
            F.count_distinct("invoice_no"), F.sum("total_amount").cast("decimal(38,3)"), F.min("invoice_date"), F.max("invoice_date")
        )
        assert_same_rows(customer_metrics_table(spark, out), customers.collect())
    # The last batch has lines of customer 9 alone, so it publishes one bucket and leaves the others as they are.
    assert [len(r.buckets) for r in committed_attempts(spark, out).orderBy("batch_id").collect()] == [2, 1, 1]


def test_batches_without_new_lines_change_nothing(spark, tmp_path):
    out = str(tmp_path / "out")
    sink = InvoiceLineSink(out, monthly=True, customers=True)
    sink(spark.createDataFrame([], INVOICE_LINE_SCHEMA), 0)
    assert monthly_revenue_table(spark, out).count() == customer_metrics_table(spark, out).count() == 0
    sink(spark.createDataFrame(BATCHES[0], INVOICE_LINE_SCHEMA), 1)
    before = monthly_revenue_table(spark, out).collect(), customer_metrics_table(spark, out).collect()
    sink(spark.createDataFrame(BATCHES[0], INVOICE_LINE_SCHEMA), 2)
    assert_same_rows(monthly_revenue_table(spark, out), before[0])
    assert_same_rows(customer_metrics_table(spark, out), before[1])
