"""Every job with a SQL restatement must return the same rows as DuckDB over the same tables."""

from __future__ import annotations

import importlib

import pytest

from tests.compare import assert_same_rows

MODULES = ["cleaning", "customers", "reports", "cohorts", "scores", "stats", "clusters", "scenarios", "landed", "churn", "history", "baskets"]


def _pairs():
    out = []
    for name in MODULES:
        try:
            mod = importlib.import_module(f"tillroll.plans.{name}")
        except ModuleNotFoundError:
            continue
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                fn = getattr(mod, attr[:-4].lower(), None)
                if fn is not None:
                    out.append(pytest.param(fn, getattr(mod, attr), id=f"{name}.{fn.__name__}"))
    return out


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", _pairs())
def test_job_matches_sql(spark, tables_dirs, duck, dataset, job, sql):
    tables_dir = tables_dirs[dataset]
    expected = duck(tables_dir).execute(sql).fetchall()
    assert_same_rows(job(spark, tables_dir), expected, rel=1e-9, abs_=1e-9)
