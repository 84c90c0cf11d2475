"""Building blocks for an exact set similarity join using prefix filtering.

See Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008). Sort each set's
tokens by ascending frequency. If two sets must share n tokens, their first shared token is not
among the last n - 1 of either. Only the *prefixes* before those suffixes have to be joined, which
excludes the frequent tokens that would match nearly every pair of sets.

Here a prefix is bounded by token frequency rather than position. This lengthens it by the tokens
tied at the boundary, but avoids sorting the tokens of a very large set.
"""

from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    when,
    xxhash64,
)

from trackloom.functions.numbers import ceil_div, total
from trackloom.operators.skew import salted_join
from trackloom.operators.spread import get_shuffle_partitions, spread_by
from trackloom.sources.scratch import materialize

PAIR_COLUMNS = ["a", "b", "a_size", "b_size"]

# Target block size per task when pairing sets that share a token or a representative.
SETS_PER_BLOCK = 100

_TOKENS_PER_PIECE = 10_000


class SimilarityThreshold(NamedTuple):
    """The minimum Jaccard similarity and shared token count for two sets to be similar."""

    min_jaccard: Fraction
    min_shared: int

    def needed(self, a_size: str, b_size: str) -> Column:
        """Return the minimum overlap required between two sets of the given sizes."""
        numerator, denominator = self.min_jaccard.as_integer_ratio()
        jaccard_overlap = ceil_div(
            (col(a_size) + col(b_size)) * numerator, numerator + denominator
        )
        return greatest(jaccard_overlap, lit(self.min_shared))

    def needed_with_any(self, size: str) -> Column:
        """Return the minimum overlap required between a set and its smallest possible match."""
        numerator, denominator = self.min_jaccard.as_integer_ratio()
        return greatest(
            ceil_div(col(size) * numerator, denominator), lit(self.min_shared)
        )


class SetIndex(NamedTuple):
    """An index of the sets that have enough shared tokens to possibly meet the threshold.

    Sets with the same size and shared tokens are *equivalent*. They have the same similarity to
    every other set, so the one with the lowest id acts as their *representative*. The ``leader``
    column holds that id, and ``twin_count`` holds the size of the equivalence class.
    """

    sets: DataFrame  # set_id, size, shared_count, leader, twin_count
    tokens: DataFrame  # the representatives' shared tokens, with frequencies and prefix bounds

    def leaders(self) -> DataFrame:
        """Return the representative rows of ``sets``, one per equivalence class."""
        return self.sets.filter("set_id = leader")

    def prefixes(self) -> DataFrame:
        """Return the rows of ``tokens`` in each set's long prefix, for candidate generation."""
        return self.tokens.filter("frequency <= long_end")


def index_sets(members: DataFrame, threshold: SimilarityThreshold) -> SetIndex:
    """Build a ``SetIndex`` from a materialized table of distinct ``(set_id, token)`` rows."""
    frequencies = members.groupBy("token").agg(count("*").alias("frequency"))
    shared_tokens = salted_join(members, frequencies.filter("frequency > 1"), ["token"])
    shared_tokens = materialize(shared_tokens, "shared-tokens")
    sizes = members.groupBy("set_id").agg(count("*").alias("size"))
    set_stats = materialize(
        _compute_set_stats(shared_tokens, sizes, threshold), "described-sets"
    )

    sets = _with_representatives(set_stats, shared_tokens)
    bounds = sets.filter("set_id = leader").select(
        "set_id", "size", "long_end", "long_tail", "short_end", "short_tail"
    )
    return SetIndex(
        sets, materialize(salted_join(shared_tokens, bounds, ["set_id"]), "set-tokens")
    )


def _with_representatives(set_stats: DataFrame, shared_tokens: DataFrame) -> DataFrame:
    """Assign each set a representative by fingerprint, then verify the match token by token.

    On a fingerprint collision, the mismatched set becomes its own representative. This adds work
    but never drops a pair.
    """
    equivalence_keys = ["size", "shared_count", "fingerprint"]
    representatives = set_stats.groupBy(equivalence_keys).agg(
        F.min("set_id").alias("leader")
    )
    unverified = salted_join(set_stats, representatives, equivalence_keys)
    non_representatives = unverified.filter("set_id != leader").select(
        "set_id", "leader"
    )
    representative_tokens = shared_tokens.select(col("set_id").alias("leader"), "token")
    collisions = (
        salted_join(shared_tokens, non_representatives, ["set_id"])
        .join(representative_tokens, ["leader", "token"], "left_anti")
        .select("set_id", col("set_id").alias("own_leader"))
        .distinct()
    )
    assigned = unverified.join(collisions, "set_id", "left")
    assigned = materialize(
        assigned.withColumn("leader", coalesce("own_leader", "leader")), "led-sets"
    )
    class_sizes = assigned.groupBy("leader").agg(count("*").alias("twin_count"))
    return materialize(salted_join(assigned, class_sizes, ["leader"]), "sets")


def _token_hash() -> Column:
    return xxhash64("token")


def _compute_set_stats(
    shared_tokens: DataFrame, sizes: DataFrame, threshold: SimilarityThreshold
) -> DataFrame:
    """Compute each set's fingerprint, plus the frequency bound and suffix length of both prefixes.

    The long prefix applies when a set is the larger of a pair. The smaller set must share a higher
    fraction of its tokens, so the short prefix is enough. The window has one row per distinct
    frequency, and n membership rows have fewer than sqrt(2n) distinct frequencies.
    """
    by_frequency = shared_tokens.groupBy("set_id", "frequency").agg(
        count("*").alias("tokens"),
        bit_xor(_token_hash()).alias("fingerprint"),
    )
    frequency_window = Window.partitionBy("set_id").orderBy(desc("frequency"))
    min_overlaps = {
        "long": threshold.needed_with_any("size"),
        "short": threshold.needed("size", "size"),
    }
    bounds = []
    for prefix, min_overlap in min_overlaps.items():
        in_prefix = col("from_here_on") >= min_overlap
        bounds.append(F.max(when(in_prefix, col("frequency"))).alias(f"{prefix}_end"))
        bounds.append(total(when(~in_prefix, col("tokens"))).alias(f"{prefix}_tail"))
    return (
        by_frequency.join(sizes.filter(col("size") >= threshold.min_shared), "set_id")
        .withColumn("from_here_on", F.sum("tokens").over(frequency_window))
        .groupBy("set_id", "size")
        .agg(
            F.sum("tokens").alias("shared_count"),
            bit_xor("fingerprint").alias("fingerprint"),
            *bounds,
        )
        .filter(col("long_end").isNotNull())
    )


def crowded_tokens(prefixes: DataFrame) -> DataFrame:
    """Return the hot tokens, which appear in too many prefixes for one task.

    Each row has the token's number of ``sets``, the number of ``blocks`` to split them into, their
    largest group (``majority``), and the number of sets outside that group (``outsiders``).
    """
    set_count = F.sum("count")
    block_count = least(
        ceil_div(set_count, SETS_PER_BLOCK), lit(4 * get_shuffle_partitions(prefixes))
    )
    hot_tokens = (
        prefixes.filter(col("frequency") > SETS_PER_BLOCK)
        .groupBy("token", "group_id")
        .count()
        .groupBy("token")
        .agg(
            set_count.alias("sets"),
            block_count.alias("blocks"),
            max_by("group_id", "count").alias("majority"),
            (set_count - F.max("count")).alias("outsiders"),
        )
        .filter("blocks > 1")
    )
    return materialize(hot_tokens, "crowded-tokens")


def generate_candidate_pairs(
    prefixes: DataFrame, hot_tokens: DataFrame, threshold: SimilarityThreshold
) -> DataFrame:
    """Return all candidate pairs of sets with different ``group_id``, with the larger set as ``a``.

    ``in_both`` counts their shared tokens up to the frequency ``counted_to``.

    For a hot token, one side is hashed into blocks and the other is replicated to every block. Sets
    in the majority group are neither replicated nor joined to each other, so their cost scales with
    the number of sets outside that group.
    """
    block_count = coalesce("blocks", lit(1))
    hashed_block = array(pmod(xxhash64("set_id"), block_count))
    all_blocks = sequence(lit(0), block_count - 1)
    in_majority = col("group_id").eqNullSafe(col("majority"))
    b_majority_flags = when(in_majority, lit([False])).otherwise(lit([False, True]))
    join_keys = ["token", "b_in_majority", "block"]

    annotated_prefixes = salted_join(prefixes, hot_tokens, ["token"], "left")
    larger = (
        annotated_prefixes.withColumn("b_in_majority", explode(b_majority_flags))
        .withColumn(
            "block",
            explode(when(col("b_in_majority"), all_blocks).otherwise(hashed_block)),
        )
        .select(*join_keys, *_alias_for_side("a", "long"))
    )
    smaller = (
        annotated_prefixes.filter("frequency <= short_end")
        .withColumn("b_in_majority", in_majority)
        .withColumn(
            "block",
            explode(when(col("b_in_majority"), hashed_block).otherwise(all_blocks)),
        )
        .select(*join_keys, *_alias_for_side("b", "short"))
    )
    # Any remaining shared tokens are in the suffix of the set whose prefix ends first.
    max_suffix_overlap = least(
        when(col("a_end") <= col("b_end"), col("a_tail")),
        when(col("b_end") <= col("a_end"), col("b_tail")),
    )
    return (
        spread_by(larger, *join_keys)
        .join(smaller, join_keys)
        .filter(
            "a_group != b_group AND (a_size > b_size OR (a_size = b_size AND a > b))"
        )
        .filter(col("b_size") >= threshold.needed_with_any("a_size"))
        .groupBy(
            *PAIR_COLUMNS,
            least("a_end", "b_end").alias("counted_to"),
            max_suffix_overlap.alias("uncounted"),
        )
        .agg(count("*").alias("in_both"))
        .filter(
            col("in_both") + col("uncounted") >= threshold.needed("a_size", "b_size")
        )
        .drop("uncounted")
    )


def _alias_for_side(side: str, prefix: str) -> list[Column]:
    aliases = {
        "set_id": side,
        "group_id": f"{side}_group",
        "size": f"{side}_size",
        f"{prefix}_end": f"{side}_end",
        f"{prefix}_tail": f"{side}_tail",
    }
    return [col(column).alias(alias) for column, alias in aliases.items()]


def confirmed_pairs(
    candidates: DataFrame, tokens: DataFrame, threshold: SimilarityThreshold
) -> DataFrame:
    """Return the candidates that meet the threshold, with their full overlap as ``in_both``.

    Tokens of ``a`` that have not been counted yet are looked up in ``b``.
    """
    candidates = materialize(candidates, "candidates")
    suffix_matches = (
        join_left_set_tokens(candidates, tokens)
        .filter(col("frequency") > col("counted_to"))
        .join(
            tokens.select(col("set_id").alias("b"), "token"),
            ["b", "token"],
            "left_semi",
        )
    )
    return (
        candidates.select(*PAIR_COLUMNS, "in_both")
        .union(suffix_matches.select(*PAIR_COLUMNS, lit(1)))
        .groupBy(PAIR_COLUMNS)
        .agg(F.sum("in_both").alias("in_both"))
        .filter(col("in_both") >= threshold.needed("a_size", "b_size"))
    )


def join_left_set_tokens(candidates: DataFrame, tokens: DataFrame) -> DataFrame:
    """Join each materialized candidate pair to the tokens of its set ``a``.

    Each join key pairs one chunk of a set's tokens with one block of its candidates, so neither a
    very large set nor a set with many candidates overloads a single task.
    """
    chunk_count = ceil_div(col("a_size"), _TOKENS_PER_PIECE)
    block_counts = candidates.groupBy("a").agg(
        ceil_div(count("*"), SETS_PER_BLOCK).alias("blocks")
    )
    a_tokens = tokens.withColumnsRenamed({"set_id": "a", "size": "a_size"})
    replicated_tokens = salted_join(a_tokens, block_counts, ["a"]).select(
        "a",
        pmod(xxhash64("token"), chunk_count).alias("piece"),
        explode(sequence(lit(0), col("blocks") - 1)).alias("block"),
        "token",
        "frequency",
    )
    salted_candidates = (
        salted_join(candidates, block_counts, ["a"])
        .withColumn("piece", explode(sequence(lit(0), chunk_count - 1)))
        .withColumn("block", pmod(xxhash64("b"), col("blocks")))
    )
    join_keys = ["a", "piece", "block"]
    return spread_by(salted_candidates, *join_keys).join(replicated_tokens, join_keys)
