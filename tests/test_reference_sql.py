"""Every job that has reference SQL returns the same rows as DuckDB over the same tables."""

import os

import pytest

from gaugeline.plans import jobs
from gaugeline.sql import reference_sql
from gaugeline.streaming import jobs as stream_jobs
from tests.compare import diff
from tests.conftest import data_root

SQL = reference_sql()


def _job(name):
    return getattr(jobs, name, None) or getattr(stream_jobs, name)


def _folders():
    out = ["sf0.01"]
    if os.path.isdir(f"{data_root()}/odd"):
        out.append("odd")
    return out


@pytest.mark.parametrize("folder", _folders())
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, name, folder):
    data_dir = f"{data_root()}/{folder}"
    n_got, n_want, extra, missing = diff(_job(name)(spark, data_dir), data_dir, SQL[name])
    assert (n_got, extra, missing) == (n_want, [], []), f"{name}: {n_got} vs {n_want}"
