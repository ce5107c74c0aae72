"""Compare queries with their reference SQL, where defined, on sample, edge-case and empty data."""

from __future__ import annotations

import pytest

from tests.comparison import (
    assert_query_matches_sql,
    assert_rows_equal,
    get_query_sql_params,
)
from tripwatch.queries.index import MODULES


@pytest.mark.parametrize(("query", "sql"), get_query_sql_params(MODULES))
def test_query_matches_reference_sql(spark, query, sql, sample_dir, odd_dir, empty_dir):
    assert_query_matches_sql(spark, query, sql, [sample_dir, odd_dir, empty_dir])


@pytest.mark.parametrize(
    "other",
    [
        [],
        [(1, 2.0), (1, 2.0)],
        [(1, 2.001)],
        [(1, None)],
        [(1, float("nan"))],
        [(2, 2.0)],
    ],
)
def test_assert_rows_equal_detects_mismatches(other):
    with pytest.raises(AssertionError):
        assert_rows_equal([(1, 2.0)], other)
