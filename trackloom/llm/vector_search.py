"""Exact top-k inner product search, using one KD-tree per shard.

Vectors are hash-partitioned into shards and queries into blocks, both of bounded size, and a task
searches one tree for one block at a time. Shards are searched in rounds of increasing size. Each
query's current k-th best match is the threshold for the next round, so its trees prune from the
start and return only candidates that can still enter the top k. The number of matches shuffled per
query grows with the number of rounds, not the number of shards.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from trackloom.llm.batches import positions_within_segments
from trackloom.llm.kd_tree import (
    NO_SCORE,
    KdTree,
    build_tree,
    from_bytes,
    search_tree,
    to_bytes,
)
from trackloom.operators.ranking import first_per_key, top_k_per_key
from trackloom.operators.spread import get_shuffle_partitions, spread_by
from trackloom.sources.scratch import RollingTable, materialize

# Each round multiplies the shards searched by this factor, and finds fewer than factor * k matches.
_ROUND_GROWTH_FACTOR = 8

# Maximum number of trees and query blocks per join key.
_TILE_SHARDS, _TILE_BLOCKS = 4, 32

_MATCHES_SCHEMA = "query_id BIGINT, vec_id BIGINT, score BIGINT"


def quantize(embedding: Column, scale: int) -> Column:
    """Convert each component x to the long ``floor(scale * x)``; null if any is null or non-finite."""
    doubles = embedding.cast("array<double>")
    is_finite = forall(doubles, lambda x: F.abs(x) < math.inf)
    return when(is_finite, transform(doubles, lambda x: floor(x * scale)))


def find_top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    shard_rows: int = 65_536,
    block_rows: int = 8_192,
    leaf_size: int = 128,
) -> DataFrame:
    """Return each query's top ``k`` matches as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both tables have a ``vec_id`` and a ``vector`` of integers. Ranks start at 1, ties go to the
    smaller id, and a query never matches a row with its own id.

    Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded, and
    scores are clipped to the range of a long. Duplicate rows are all candidates, and duplicate
    query ids are searched once, using the vector that sorts first. Other columns are ignored. If
    either table is empty, so is the result.
    """
    if min(k, shard_rows, block_rows, leaf_size) < 1:
        raise ValueError("k and all sizes must be at least 1")
    spark = vectors.sparkSession
    # Trees and blocks are cross-joined, so keep both large, but create enough to use every core.
    min_splits = math.isqrt(spark.sparkContext.defaultParallelism) + 1
    n_shards = max(math.ceil(vectors.count() / shard_rows), min_splits)
    n_blocks = max(math.ceil(queries.count() / block_rows), min_splits)
    trees = materialize(
        _build_trees(_filter_valid_vectors(vectors), n_shards, leaf_size), "trees"
    )
    unique_queries = first_per_key(
        _filter_valid_vectors(queries), ["vec_id"], [col("vector")]
    )
    unique_queries = materialize(
        unique_queries.withColumn("block", _hash_bucket(n_blocks)), "queries"
    )

    matches_table = RollingTable("matches")
    top_matches = spark.createDataFrame([], f"{_MATCHES_SCHEMA}, ordinal INT").limit(0)
    for shards in _iter_search_rounds(n_shards):
        pairs = _join_trees_with_blocks(
            trees,
            shards,
            _build_query_blocks(
                unique_queries, top_matches.filter(col("ordinal") == k)
            ),
            n_blocks,
        )
        candidates = pairs.mapInArrow(
            partial(_search_partition, k), _MATCHES_SCHEMA
        ).union(top_matches.drop("ordinal"))
        ranked = top_k_per_key(
            candidates, ["query_id"], [desc("score"), col("vec_id")], k
        )
        top_matches = matches_table.replace(ranked)
    return top_matches.select(
        "query_id", col("ordinal").alias("rank"), "vec_id", "score"
    )


def _iter_search_rounds(n_shards: int) -> Iterator[range]:
    """Yield each round's shards. Sharding is random, so early rounds are a representative sample."""
    start, stop = 0, 1
    while start < n_shards:
        yield range(start, min(stop, n_shards))
        start, stop = stop, stop * _ROUND_GROWTH_FACTOR


def _join_trees_with_blocks(
    trees: DataFrame, shards: range, blocks: DataFrame, n_blocks: int
) -> DataFrame:
    """Pair each ``tree`` in the given shards with each block of ``queries`` exactly once.

    The cross join is split into tiles, so a tree or block is shuffled once per tile rather than
    once per pair. Tiles shrink if there would otherwise be fewer tiles than partitions.
    """
    n_partitions = get_shuffle_partitions(trees)

    def count_buckets(n_items: int, max_per_bucket: int, target_buckets: int) -> int:
        return max(math.ceil(n_items / max_per_bucket), min(n_items, target_buckets))

    n_rows = count_buckets(len(shards), _TILE_SHARDS, n_partitions)
    n_columns = count_buckets(n_blocks, _TILE_BLOCKS, math.ceil(n_partitions / n_rows))
    join_keys = ["row", "column"]
    tiled_trees = trees.filter(col("shard").between(shards[0], shards[-1])).select(
        "tree",
        (col("shard") % n_rows).alias("row"),
        _explode_buckets(n_columns).alias("column"),
    )
    tiled_blocks = blocks.select(
        "queries",
        _explode_buckets(n_rows).alias("row"),
        (col("block") % n_columns).alias("column"),
    )
    return (
        spread_by(tiled_trees, *join_keys)
        .join(spread_by(tiled_blocks, *join_keys).hint("merge"), join_keys)
        .drop(*join_keys)
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    has_no_nulls = forall("vector", lambda component: component.isNotNull())
    typed = vectors.select(
        col("vec_id").cast("long"), col("vector").cast("array<bigint>")
    )
    return typed.filter(col("vec_id").isNotNull() & has_no_nulls)


def _hash_bucket(n_buckets: int) -> Column:
    return pmod(xxhash64("vec_id", "vector"), lit(n_buckets)).cast("int")


def _explode_buckets(n_buckets: int) -> Column:
    return explode(sequence(lit(0), lit(n_buckets - 1)))


def _build_trees(vectors: DataFrame, n_shards: int, leaf_size: int) -> DataFrame:
    def build_shard_tree(rows: pa.Table) -> pa.Table:
        tree = build_tree(
            rows["vec_id"].to_numpy(), _to_matrix(rows["vector"]), leaf_size
        )
        return pa.table({"shard": rows["shard"][:1], "tree": [to_bytes(*tree)]})

    sharded = vectors.withColumn("shard", _hash_bucket(n_shards))
    return sharded.groupBy("shard").applyInArrow(
        build_shard_tree, "shard INT, tree BINARY"
    )


def _build_query_blocks(queries: DataFrame, kth_matches: DataFrame) -> DataFrame:
    """Serialize each block's queries in id order, each with its k-th best match as a threshold."""

    def serialize_block(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        threshold_arrays = (
            rows[name].fill_null(NO_SCORE).to_numpy() for name in ("floor", "floor_id")
        )
        payload = to_bytes(
            rows["vec_id"].to_numpy(), _to_matrix(rows["vector"]), *threshold_arrays
        )
        return pa.table({"block": rows["block"][:1], "queries": [payload]})

    thresholds = kth_matches.selectExpr(
        "query_id AS vec_id", "score AS floor", "vec_id AS floor_id"
    )
    grouped = queries.join(thresholds, "vec_id", "left").groupBy("block")
    return grouped.applyInArrow(serialize_block, "block INT, queries BINARY")


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), max(lengths.max(), 1)), np.int64)
    row_idx = np.repeat(np.arange(len(vectors)), lengths)
    matrix[row_idx, positions_within_segments(lengths)] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _search_partition(
    k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for tree, block in zip(batch["tree"], batch["queries"], strict=True):
            ids, queries, thresholds, threshold_ids = from_bytes(block.as_py())
            shard_tree = KdTree(*from_bytes(tree.as_py()))
            query_id, vec_id, score = search_tree(
                shard_tree, ids, queries, thresholds, k
            )
            query_idx = np.searchsorted(ids, query_id)
            # Break ties by id, or every shard would return its copies of a heavily duplicated vector.
            is_better = (score > thresholds[query_idx]) | (
                vec_id < threshold_ids[query_idx]
            )
            columns = [
                pa.array(values[is_better], pa.int64())
                for values in (query_id, vec_id, score)
            ]
            yield pa.record_batch(columns, names=["query_id", "vec_id", "score"])
