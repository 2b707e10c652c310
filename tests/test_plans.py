"""Scale guards on the physical plans of the main jobs."""

from __future__ import annotations

import pytest

from tillroll.plans import cleaning, cohorts, customers, reports, scores, stats

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")

JOBS = [
    cleaning.cleaning_funnel,
    cleaning.dataset_summary,
    customers.segment_summary,
    customers.pareto_curve,
    reports.monthly_trends,
    reports.weekday_hour_revenue,
    cohorts.cohort_retention,
    scores.evaluate_scores,
    stats.describe_line_columns,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_in_plan(spark, tables_dirs, job):
    plan = _plan(job(spark, tables_dirs["sf0.001"]))
    assert not any(node in plan for node in PYTHON_NODES)


def test_filters_and_columns_reach_the_scan(spark, tables_dirs):
    df = reports.monthly_revenue(spark, tables_dirs["sf0.001"])
    text = _plan(df)
    pushed = text[text.index("PushedFilters: [") :].split("]", 1)[0]
    assert "IsNotNull(customer_id)" in pushed
    assert "ReadSchema: struct<invoice_no:string" in text
