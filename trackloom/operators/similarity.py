"""Exact set similarity joins that return similar pairs or their connected components.

Both operators take a materialized table of distinct ``(set_id, token)`` rows and scan it several
times.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from trackloom.functions.numbers import ceil_div, total
from trackloom.operators.components import connected_components
from trackloom.operators.prefix_filter import (
    PAIR_COLUMNS,
    SETS_PER_BLOCK,
    SetIndex,
    SimilarityThreshold,
    generate_candidate_pairs,
    confirmed_pairs,
    crowded_tokens,
    index_sets,
)
from trackloom.operators.skew import salted_join
from trackloom.operators.spread import spread_by
from trackloom.sources.scratch import materialize

# If hot tokens produce at most this many join rows, running the exhaustive join is fastest.
AFFORDABLE_MEETINGS = 10_000_000

# Number of MinHash orderings used to find neighbours among sets that share a hot token.
_MINHASH_ROUNDS = 4

# Cost of comparing a set with one neighbour in every MinHash round, in join rows per prefix token.
_COMPARISON_COST = 100


def find_similar_pairs(members: DataFrame, threshold: SimilarityThreshold) -> DataFrame:
    """Return every pair of similar sets ``a < b``, with ``a_size``, ``b_size`` and ``in_both``."""
    index = index_sets(members, threshold)
    prefixes = index.prefixes().withColumn("group_id", col("set_id"))
    candidates = generate_candidate_pairs(prefixes, crowded_tokens(prefixes), threshold)
    self_pairs = (
        index.leaders()
        .filter(_equivalent_sets_are_similar(threshold))
        .select("set_id", "set_id", "size", "size", "shared_count")
    )
    representative_pairs = confirmed_pairs(candidates, index.tokens, threshold).union(
        self_pairs
    )
    return _expand_representative_pairs(representative_pairs, index)


def find_similar_groups(
    members: DataFrame, threshold: SimilarityThreshold
) -> DataFrame:
    """Return each ``set_id`` that has a match, with its component's lowest id as ``group_id``.

    A cluster of near-duplicates has quadratically many pairs, but only a few are needed to connect
    it. Sets that share a hot token are therefore linked to a growing number of neighbours for as
    long as that is cheaper than the exhaustive join. The exhaustive join then finds all remaining
    edges between different groups.
    """
    index = index_sets(members, threshold)

    def verify_edges(candidates: DataFrame) -> DataFrame:
        return confirmed_pairs(candidates, index.tokens, threshold).select("a", "b")

    groups = index.sets.select("set_id", "leader").limit(0)
    prefixes = index.prefixes().withColumn("group_id", col("set_id"))
    hot_tokens, reach = crowded_tokens(prefixes), 1
    while _is_neighbour_search_cheaper(hot_tokens, reach):
        neighbour_pairs = _find_hot_token_neighbours(prefixes, hot_tokens, reach)
        groups = connected_components(verify_edges(neighbour_pairs).union(groups))
        prefixes = materialize(
            _with_group_id(index.prefixes(), groups), "grouped-prefixes"
        )
        hot_tokens = crowded_tokens(prefixes)
        reach = 4 * reach

    edges = verify_edges(
        generate_candidate_pairs(prefixes, hot_tokens, threshold)
    ).union(groups)
    components = connected_components(edges).withColumnRenamed("node", "leader")
    return (
        salted_join(index.sets, components, ["leader"], "left")
        .filter(col("component").isNotNull() | _equivalent_sets_are_similar(threshold))
        .select("set_id", coalesce("component", "leader").alias("group_id"))
    )


def _equivalent_sets_are_similar(threshold: SimilarityThreshold) -> Column:
    """Check whether equivalent sets meet the threshold; their overlap is ``shared_count``."""
    return (col("twin_count") > 1) & (
        col("shared_count") >= threshold.needed("size", "size")
    )


def _expand_representative_pairs(
    representative_pairs: DataFrame, index: SetIndex
) -> DataFrame:
    """Expand each pair of representatives into all pairs of their equivalent sets, in blocks."""
    block_count = ceil_div(col("twin_count"), SETS_PER_BLOCK)
    blocks_per_class = index.leaders().select("leader", block_count)
    equivalent_sets = index.sets.select(
        "leader", pmod(xxhash64("set_id"), block_count), "set_id"
    )
    pairs = (
        representative_pairs.join(blocks_per_class.toDF("a", "a_blocks"), "a")
        .join(blocks_per_class.toDF("b", "b_blocks"), "b")
        .withColumn("a_block", explode(sequence(lit(0), col("a_blocks") - 1)))
        .transform(spread_by, "a", "a_block")
        .withColumn("b_block", explode(sequence(lit(0), col("b_blocks") - 1)))
        .join(equivalent_sets.toDF("a", "a_block", "a_twin"), ["a", "a_block"])
        .join(equivalent_sets.toDF("b", "b_block", "b_twin"), ["b", "b_block"])
        .filter("a != b OR a_twin < b_twin")
    )
    in_order = col("a_twin") < col("b_twin")
    return pairs.select(
        least("a_twin", "b_twin").alias("a"),
        greatest("a_twin", "b_twin").alias("b"),
        when(in_order, col("a_size")).otherwise(col("b_size")).alias("a_size"),
        when(in_order, col("b_size")).otherwise(col("a_size")).alias("b_size"),
        "in_both",
    )


def _is_neighbour_search_cheaper(hot_tokens: DataFrame, reach: int) -> bool:
    set_count = col("sets").cast("double")
    non_majority_count = col("outsiders")
    join_cost, cost_per_neighbour = hot_tokens.agg(
        total(set_count * non_majority_count),
        total(set_count + _COMPARISON_COST * non_majority_count),
    ).first()
    return join_cost > max(AFFORDABLE_MEETINGS, reach * cost_per_neighbour)


def _find_hot_token_neighbours(
    prefixes: DataFrame, hot_tokens: DataFrame, reach: int
) -> DataFrame:
    """Return likely matches from other groups for each set with a hot token in its prefix.

    In each round, sets are bucketed by the MinHash of their hot tokens, so near-duplicates tend to
    share a bucket. Each set is paired with the ``reach`` preceding sets in its bucket.
    """
    minhashes = [
        F.min(
            struct(
                xxhash64(lit([reach, round_index]), "token").alias("queue"), "blocks"
            )
        )
        for round_index in range(_MINHASH_ROUNDS)
    ]
    sort_hash = xxhash64("queue", "a")
    bucket_window = Window.partitionBy("queue", pmod(sort_hash, col("blocks"))).orderBy(
        sort_hash, "a"
    )
    return (
        salted_join(prefixes, hot_tokens, ["token"])
        .groupBy("set_id", "size", "group_id")
        .agg(array(*minhashes).alias("choices"))
        .select(struct("set_id", "size", "group_id").alias("a"), inline("choices"))
        .withColumn(
            "ahead", collect_list("a").over(bucket_window.rowsBetween(-reach, -1))
        )
        .select("a", explode("ahead").alias("b"))
        .filter("a.group_id != b.group_id")
        .select("a.set_id", "b.set_id", "a.size", "b.size")
        .toDF(*PAIR_COLUMNS)
        .distinct()
        .withColumns({"counted_to": lit(0), "in_both": lit(0)})
    )


def _with_group_id(prefixes: DataFrame, components: DataFrame) -> DataFrame:
    joined = salted_join(
        prefixes, components.toDF("set_id", "group_id"), ["set_id"], "left"
    )
    return joined.withColumn("group_id", coalesce("group_id", "set_id"))
