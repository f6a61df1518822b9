"""Every job that has SQL beside it must agree with that SQL in DuckDB."""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import tabwright.plans
from tests.oracle import assert_same


def _pairs():
    for info in pkgutil.iter_modules(tabwright.plans.__path__):
        mod = importlib.import_module(f"tabwright.plans.{info.name}")
        for attr in dir(mod):
            if attr.endswith("_SQL"):
                fn = getattr(mod, attr[: -len("_SQL")].lower(), None)
                if callable(fn):
                    yield pytest.param(fn, getattr(mod, attr), id=f"{info.name}.{fn.__name__}")


@pytest.mark.parametrize("job,sql", list(_pairs()))
def test_job_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql, digits=4)


@pytest.mark.parametrize("job,sql", list(_pairs()))
def test_job_matches_sql_on_odd_rows(spark, odd, job, sql):
    """The same check over the small tables with NULLs, repeated rows and repeated keys."""
    assert_same(job(spark, odd), odd, sql, digits=4)
