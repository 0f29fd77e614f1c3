"""Every job that has reference SQL returns exactly what the SQL returns."""

import pytest

from helpers import duckdb_rows, spark_rows
from killfeed.catalog import JOBS
from killfeed.plans.reference_sql import ORACLES


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_reference_sql_sf001(spark, sf001, name):
    assert spark_rows(JOBS[name](spark, sf001)) == duckdb_rows(sf001, ORACLES[name])


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_reference_sql_odd_rows(spark, odd, name):
    assert spark_rows(JOBS[name](spark, odd)) == duckdb_rows(odd, ORACLES[name])
