"""Every report with reference SQL returns exactly what the SQL returns (as a multiset).

Run over the sf0.01 tables and over the small tables with NULLs, repeated
rows and repeated keys.
"""

from __future__ import annotations

import pytest

from oracle_compare import compare, duck
from ordertally.plans import jobs
from ordertally.plans.oracle import ORACLE_SQL

NAMES = sorted(ORACLE_SQL)


@pytest.fixture(scope="module")
def duck_sf001(sf001):
    return duck(sf001)


@pytest.fixture(scope="module")
def duck_odd(odd_dir):
    return duck(odd_dir)


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_sf001(spark, sf001, duck_sf001, name):
    df = getattr(jobs, f"{name}_job")(spark, sf001)
    assert compare(df, duck_sf001, ORACLE_SQL[name]) == []


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_odd(spark, odd_dir, duck_odd, name):
    df = getattr(jobs, f"{name}_job")(spark, odd_dir)
    assert compare(df, duck_odd, ORACLE_SQL[name]) == []
