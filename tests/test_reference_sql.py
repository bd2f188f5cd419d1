"""Every job that has reference SQL returns the same rows as DuckDB on the sample tables.

Each report is compared on the 0.01 sample scale and on the small ``odd``
tables, which concentrate NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from costlens import jobs
from costlens.oracle import oracle_queries
from tests.compare import assert_same, duck

REFERENCE = oracle_queries()


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.fixture(scope="module")
def odd_dir(sf001):
    path = os.path.join(os.path.dirname(sf001), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the sample scales")
    return path


@pytest.fixture(scope="module")
def odd_con(odd_dir):
    return duck(odd_dir)


@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_matches_reference_sql(spark, sf001, con, name):
    job = getattr(jobs, name)
    assert_same(job(spark, sf001), con, REFERENCE[name], name)


@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_matches_reference_sql_on_odd_tables(spark, odd_dir, odd_con, name):
    job = getattr(jobs, name)
    assert_same(job(spark, odd_dir), odd_con, REFERENCE[name], name)
