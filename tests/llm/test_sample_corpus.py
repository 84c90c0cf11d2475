"""Tests for queries on the sample corpus against reference SQL."""

import duckdb

from tests.support import assert_same_table
from trackloom.llm import queries
from trackloom.plain_sql import load_sql
from trackloom.sources.folder import get_table_path


def test_nearest_vectors_matches_brute_force(spark, sample_folder):
    with duckdb.connect() as connection:
        connection.read_parquet(
            get_table_path(sample_folder, "embeddings")
        ).create_view("embeddings")
        expected = connection.sql(load_sql("nearest_vectors")).to_arrow_table()
    assert_same_table(queries.nearest_vectors(spark, sample_folder).toArrow(), expected)
