"""Test that every named query with an exact result matches its reference SQL."""

import pytest

from tests.support import assert_same_table, run_reference_sql
from trackloom.named_queries import discover_queries
from trackloom.plain_sql import SQL_FILES, load_sql

QUERIES = discover_queries()


@pytest.mark.parametrize("name", [name for name in QUERIES if name in SQL_FILES])
def test_query_matches_reference_sql(spark, data_folder, name):
    expected = run_reference_sql(data_folder, load_sql(name))
    assert_same_table(QUERIES[name](spark, data_folder).toArrow(), expected)


@pytest.mark.parametrize(
    "name", ["weight_histogram", "yearly_trend", "overlap_degree", "key_distribution"]
)
def test_small_reports_are_sorted_by_first_column(spark, sample_folder, name):
    first_column = [row[0] for row in QUERIES[name](spark, sample_folder).collect()]
    assert first_column == sorted(first_column)
