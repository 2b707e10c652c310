"""Histogram edges, filters that reach the Parquet scan, and stores that hold nothing yet."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tillroll.functions.binning import unit_interval_bin
from tillroll.operators import churn, cleaning
from tillroll.plans.scores import probability_histogram_of
from tillroll.session import read_if_present


def test_every_edge_starts_its_own_bin(spark):
    edges = spark.createDataFrame([(i, i / 40) for i in range(41)] + [(-1, -0.1), (-1, 1.1), (-1, None)], "i int, churn_prob double")
    found = edges.select("i", unit_interval_bin(F.col("churn_prob"), 40).alias("bin")).collect()
    assert [r.bin for r in found] == [*range(40), 39, None, None, None]
    assert [r["count"] for r in probability_histogram_of(edges).orderBy("bin").collect()] == [1] * 39 + [2]


def test_cleaning_filters_reach_the_scan(spark, tables_dirs):
    spark.conf.set("spark.sql.maxMetadataStringLength", 2000)
    lines = spark.read.parquet(f"{tables_dirs['sf0.001']}/invoice_lines.parquet")
    kept = cleaning.positive_lines(cleaning.drop_cancellations(cleaning.known_customers(lines)))
    pushed = kept._jdf.queryExecution().executedPlan().toString().split("PushedFilters: ")[1].split("ReadSchema")[0]
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert not [part for part in ("IsNotNull(customer_id)", "StringStartsWith(invoice_no,C)", "GreaterThan(quantity,0)", "GreaterThan(unit_price,") if part not in pushed], pushed


def test_only_a_missing_path_counts_as_nothing_stored(spark, tmp_path):
    assert read_if_present(spark, str(tmp_path / "none")) is None
    assert churn.latest_model_folder(str(tmp_path / "none")) is None
    (tmp_path / "empty").mkdir()
    with pytest.raises(AnalysisException):
        read_if_present(spark, str(tmp_path / "empty"))
