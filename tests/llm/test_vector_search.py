"""Tests for KD-tree inner product search against a brute-force reference."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm import samples
from tests.support import collect_sorted
from trackloom.llm import kd_tree, vector_search
from trackloom.llm.vector_search import quantize, find_top_inner_products

VECTOR_SCHEMA = "vec_id BIGINT, vector ARRAY<BIGINT>"
LONG_MAX = 2**63 - 1


def brute_force_top_k(vectors, queries, k):
    def score(left, right):
        return min(
            max(sum(a * b for a, b in zip(left, right, strict=False)), -LONG_MAX),
            LONG_MAX,
        )

    return [
        (query_id, rank, vec_id, -negated_score)
        for query_id, query in sorted(queries)
        for rank, (negated_score, vec_id) in enumerate(
            sorted(
                (-score(query, vector), other_id)
                for other_id, vector in vectors
                if other_id != query_id
            )[:k],
            1,
        )
    ]


def run_search_with_reference(points, n_queries, k):
    ids = np.random.default_rng(0).permutation(len(points)) - 5
    tree = kd_tree.KdTree(
        *kd_tree.from_bytes(kd_tree.to_bytes(*kd_tree.build_tree(ids, points, 8)))
    )
    min_scores = np.full(n_queries, kd_tree.NO_SCORE)
    actual = kd_tree.search_tree(
        tree, ids[:n_queries], points[:n_queries], min_scores, k
    )
    vectors = list(zip(ids.tolist(), points.tolist(), strict=True))
    expected = [
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_top_k(
            vectors, vectors[:n_queries], k
        )
    ]
    return sorted(zip(*(column.tolist() for column in actual), strict=True)), sorted(
        expected
    )


@pytest.mark.parametrize("largest", [1, 128, 2**28, 2**62])
def test_tree_search_returns_exact_scores_and_breaks_ties_by_id(largest):
    actual, expected = run_search_with_reference(
        np.random.default_rng(1).integers(-largest, largest, (300, 6)), 20, 7
    )
    assert actual == expected


def test_bounding_boxes_prune_most_points_in_low_dimensions(monkeypatch):
    original_products = kd_tree._products
    product_counts = []

    def products_spy(queries, points):
        product_counts.append(len(queries) * len(points))
        return original_products(queries, points)

    monkeypatch.setattr(kd_tree, "_products", products_spy)
    actual, expected = run_search_with_reference(
        np.random.default_rng(2).integers(-999, 999, (8_000, 3)), 10, 5
    )
    assert actual == expected and sum(product_counts) < 0.2 * 8_000 * 10


@pytest.mark.parametrize("shard_rows", [10_000, 40, 3])
def test_shards_and_blocks_do_not_change_the_result(spark, as_on_a_cluster, shard_rows):
    valid_rows = list(
        enumerate(np.random.default_rng(3).integers(-3, 4, (150, 5)).tolist())
    )
    valid_rows += [
        (200, []),
        (210, [9]),
        (220, [1] * 3_000),
        valid_rows[7],
        valid_rows[7],
    ]
    invalid_rows = [(None, [9] * 5), (230, None), (240, [9, None, 9])]
    vectors_df = samples.with_conflicting_columns(
        spark.createDataFrame(valid_rows + invalid_rows, VECTOR_SCHEMA)
    )
    queries_df = vectors_df.filter("vec_id % 10 = 0")
    matches_df = find_top_inner_products(
        vectors_df, queries_df.union(queries_df), 6, shard_rows=shard_rows, block_rows=9
    )
    assert collect_sorted(matches_df) == brute_force_top_k(
        valid_rows, [row for row in valid_rows if row[0] % 10 == 0], 6
    )


@pytest.mark.parametrize(
    ("shards", "n_blocks"), [(range(1), 1), (range(1, 3), 5), (range(8, 61), 70)]
)
def test_tiled_join_pairs_each_selected_tree_with_each_block_once(
    spark, shards, n_blocks
):
    trees_df = spark.range(70).selectExpr("id AS shard", "id AS tree")
    blocks_df = spark.range(n_blocks).selectExpr("id AS block", "id AS queries")
    pairs_df = vector_search._join_trees_with_blocks(
        trees_df, shards, blocks_df, n_blocks
    )
    assert collect_sorted(pairs_df) == [
        (tree, block) for tree in shards for block in range(n_blocks)
    ]


@pytest.mark.parametrize("copies", [0, 3_000])
def test_shuffled_candidate_count_does_not_scale_with_shard_count(
    spark, monkeypatch, copies
):
    points = (
        np.random.default_rng(4).integers(1, 999, (6_000, 4)).tolist()
        + [[999] * 4] * copies
    )
    rows = list(enumerate(points))
    k = 5
    n_shards = 64
    candidate_counts = []
    original_top_k = vector_search.top_k_per_key

    def top_k_spy(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_top_k(candidates_df, *args)

    monkeypatch.setattr(vector_search, "top_k_per_key", top_k_spy)
    vectors_df = spark.createDataFrame(rows, VECTOR_SCHEMA)
    matches_df = find_top_inner_products(
        vectors_df,
        vectors_df.filter("vec_id < 40"),
        k,
        shard_rows=math.ceil(len(rows) / n_shards),
    )
    assert collect_sorted(matches_df) == brute_force_top_k(rows, rows[:40], k)
    assert sum(candidate_counts) < 40 * k * n_shards / 2


def test_fewer_than_k_candidates_returns_partial_or_empty_results(spark):
    df = spark.createDataFrame([(1, [2]), (2, [-3])], VECTOR_SCHEMA)
    assert collect_sorted(find_top_inner_products(df, df, 20)) == [
        (1, 1, 2, -6),
        (2, 1, 1, -6),
    ]
    for vectors_df, queries_df in [
        (df.limit(0), df),
        (df, df.limit(0)),
        [df.filter("vec_id = 1")] * 2,
    ]:
        assert find_top_inner_products(vectors_df, queries_df, 20).collect() == []


def test_quantize_floors_components_and_requires_finite_values(spark):
    rows = [
        [0.5, -0.001, 0.0157],
        [],
        None,
        [1.0, None],
        [math.nan],
        [-math.inf],
        [3e38],
    ]
    embeddings_df = spark.createDataFrame(
        enumerate(rows), "no INT, embedding ARRAY<FLOAT>"
    )
    quantized = (
        embeddings_df.orderBy("no").select(quantize(col("embedding"), 64)).collect()
    )
    assert [row[0] for row in quantized] == [
        [32, -1, 1],
        [],
        None,
        None,
        None,
        None,
        [LONG_MAX],
    ]
