"""Tests that each catalog query returns the same rows as its reference SQL, where one exists."""

import pytest

from searoom import plain_sql
from searoom.catalog import all_queries
from tests.comparing import assert_same_rows, run_reference_sql

QUERIES_WITH_REFERENCE_SQL = sorted(plain_sql.names() & set(all_queries()))


@pytest.mark.parametrize("data_set", ["small_data", "rough_data"])
@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_query_matches_reference_sql(spark, request, name, data_set):
    data_dir = request.getfixturevalue(data_set)
    expected = run_reference_sql(name, data_dir)
    assert expected.num_rows > 0
    assert_same_rows(all_queries()[name](spark, data_dir), expected)
