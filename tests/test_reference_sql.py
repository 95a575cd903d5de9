"""Every job that has reference SQL returns exactly what DuckDB returns."""

from __future__ import annotations

import inspect

import pytest

from reelscope.catalog import browse_jobs, model_jobs, site_jobs, stream_jobs, table_jobs, word_jobs
from tests.conftest import assert_same_rows, tables_dir


def _pairs():
    for module in (browse_jobs, word_jobs, model_jobs, table_jobs, site_jobs, stream_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sql = getattr(module, name.removesuffix("_job").upper() + "_SQL", None)
            if sql is not None:
                yield pytest.param(fn, sql, id=name)


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", list(_pairs()))
def test_job_matches_reference_sql(spark, job, sql, table_set):
    folder = tables_dir(table_set)
    assert_same_rows(job(spark, folder), sql, folder)
