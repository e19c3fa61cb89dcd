"""Each job equals its check SQL, run by DuckDB over the same tables.

The SQL is written straight from the rules (windows over raw rows, unions,
correlated lookups), so agreement checks the skew-proof Spark plans against an
independent formulation.  It runs on a scale folder and on the copy of the
tables with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from tests.cases import STREAM_CASES, batch_cases
from tests.compare import differences, duckdb_over

BATCH = batch_cases()


@pytest.fixture(scope="module")
def duck_sf001(sf001):
    return duckdb_over(sf001)


@pytest.fixture(scope="module")
def duck_odd(odd):
    return duckdb_over(odd)


def _check(spark, folder, con, job, sql):
    result = job(spark, folder)
    expected_cols = [d[0] for d in con.execute(sql).description]
    assert result.columns == expected_cols
    assert differences(result.collect(), con.execute(sql).fetchall()) == []


@pytest.mark.parametrize("name", sorted(BATCH))
def test_matches_sql_on_scale_folder(spark, sf001, duck_sf001, name):
    job, sql = BATCH[name]
    _check(spark, sf001, duck_sf001, job, sql)


@pytest.mark.parametrize("name", sorted(BATCH))
def test_matches_sql_on_odd_rows(spark, odd, duck_odd, name):
    job, sql = BATCH[name]
    _check(spark, odd, duck_odd, job, sql)


@pytest.mark.parametrize("name", sorted(STREAM_CASES))
def test_stream_result_matches_sql(spark, odd, duck_odd, name):
    job, sql = STREAM_CASES[name]
    _check(spark, odd, duck_odd, job, sql)
