"""Every job with a reference SQL file returns exactly the rows of that SQL."""

import pytest

from martforge import jobs
from martforge.plans import reference_sql, reference_sql_names
from tests.oracle import assert_same_rows, duckdb_over

NAMES = [n for n in reference_sql_names() if hasattr(jobs, n)]


@pytest.fixture(scope="module")
def con_sf001(sf001):
    return duckdb_over(sf001)


@pytest.fixture(scope="module")
def con_odd(odd):
    return duckdb_over(odd)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf001, con_sf001, name):
    assert_same_rows(getattr(jobs, name)(spark, sf001), con_sf001, reference_sql(name))


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_on_odd_rows(spark, odd, con_odd, name):
    assert_same_rows(getattr(jobs, name)(spark, odd), con_odd, reference_sql(name))
