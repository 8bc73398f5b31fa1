"""Jobs whose result a SQL statement states exactly, compared with DuckDB."""

import pytest

from helpers import assert_same, duck
from veilkit.plans import jobs
from veilkit.plans.oracle import ORACLE_SQL


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_expected_sql(spark, sf001, name):
    con = duck(sf001)
    assert_same(getattr(jobs, name)(spark, sf001), con, ORACLE_SQL[name])


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_expected_sql_on_odd_rows(spark, odd, name):
    con = duck(odd)
    assert_same(getattr(jobs, name)(spark, odd), con, ORACLE_SQL[name])
