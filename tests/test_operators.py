"""Test generic operators against brute-force references on skewed, multi-partition input."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, count, pairwise
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, spark_partition_id, when

from tests.support import collect_sorted
from trackloom.functions.ordering import ascending
from trackloom.operators import prefix_filter, similarity, skew
from trackloom.operators.codes import build_hash_encoder
from trackloom.operators.components import connected_components
from trackloom.operators.gaps import first_gap
from trackloom.operators.histograms import histogram
from trackloom.operators.lists import sorted_list_per_key
from trackloom.operators.numbering import with_ordinal, with_ordinal_per_key
from trackloom.operators.prefix_filter import SimilarityThreshold
from trackloom.operators.quantiles import exact_quantiles, value_counts
from trackloom.operators.thinning import deduplicate_within_batches
from trackloom.operators.upsert import upsert
from trackloom.sources.scratch import RollingTable, materialize

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

HALF_THRESHOLD = SimilarityThreshold(Fraction(1, 2), 5)


@pytest.fixture
def stored(spark):
    return lambda rows, schema: materialize(
        spark.createDataFrame(rows, schema), "input"
    )


@pytest.fixture
def rng():
    return random.Random(7)


def reference_components(edges):
    """Map each node to the smallest node in its connected component, ignoring self-loops."""
    components = {}
    for a, b in edges:
        if a != b and (a not in components or b not in components[a]):
            merged = components.get(a, {a}) | components.get(b, {b})
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def test_with_ordinal_orders_by_code_point_with_nulls_last(stored, rng):
    names = [None, "", "B", "a", "\uff5e", "\U0001f3b5"]
    rows = [(rng.choice(names), n) for n in range(2_000)]
    numbered_df = with_ordinal(
        stored(rows, "name STRING, n INT"), ascending("name", "n")
    )
    sorted_rows = sorted(rows, key=lambda row: (row[0] is None, row[0], row[1]))
    assert collect_sorted(numbered_df) == [
        (ordinal, *row) for ordinal, row in enumerate(sorted_rows, 1)
    ]


def test_with_ordinal_handles_empty_partitions(stored):
    numbered_df = with_ordinal(stored([(2,), (1,)], "n INT"), ascending("n"))
    assert collect_sorted(numbered_df) == [(1, 1), (2, 2)]


def test_with_ordinal_per_key_handles_keys_spanning_partitions(stored, rng):
    rows = [(rng.choice(["hot", f"k{rng.randrange(40)}"]), n) for n in range(2_000)]
    numbered_df = with_ordinal_per_key(
        stored(rows, "key STRING, n INT"), ["key"], ascending("n")
    )
    counters = defaultdict(lambda: count(1))
    assert collect_sorted(numbered_df) == [
        (key, n, next(counters[key])) for key, n in sorted(rows)
    ]


def test_exact_quantiles_match_numpy(stored, rng):
    hot_key_values = [round(rng.gauss(0, 9), 1) for _ in range(3_001)]
    values = {"hot": hot_key_values, "two": [1.0, 4.0], "one": [5.0]}
    rows = [(key, value) for key in values for value in [*values[key], None]]
    counts_df = value_counts(stored(rows, "key STRING, x DOUBLE"), "x", ["key"])
    probabilities = {"least": 0.0, "low": 0.3333, "median": 0.5, "greatest": 1.0}
    actual = {
        key: quantiles
        for key, *quantiles in collect_sorted(
            exact_quantiles(counts_df, probabilities, ["key"])
        )
    }
    assert actual == {
        key: pytest.approx(np.quantile(values[key], list(probabilities.values())))
        for key in values
    }


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(stored, rng, how):
    keys = [rng.choice([1, 1, 99, None, rng.randrange(60)]) for _ in range(3_000)]
    facts_df = stored([(key, rng.randrange(50)) for key in keys], "key INT, fact INT")
    lookup_df = stored(
        [(key, -key) for key in [*range(40), 1]] + [(None, 0)], "key INT, found INT"
    )
    assert collect_sorted(
        skew.salted_join(facts_df, lookup_df, ["key"], how)
    ) == collect_sorted(facts_df.join(lookup_df, "key", how))


def test_salted_join_distributes_hot_key_across_partitions(spark):
    key = when(col("id") % 2 == 0, 0).otherwise(col("id"))
    facts_df = spark.range(80_000).withColumn("key", key)
    joined_df = skew.salted_join(facts_df, facts_df.groupBy("key").count(), ["key"])
    partition_counts = (
        joined_df.groupBy(spark_partition_id()).agg(F.count("count")).collect()
    )
    assert max(row_count for _, row_count in partition_counts) < 80_000 / 4


def test_salted_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full"):
        skew.salted_join(spark.range(1), spark.range(1), ["id"], "full")


def test_first_gap_matches_brute_force(stored, rng):
    boundaries = [0, 0, 0, 1, 61, 62, 63, 100, 124, 200, 248]
    intervals = [
        (key, *sorted(rng.choices(boundaries, k=2)))
        for key in range(400)
        for _ in range(1 + key % 5)
    ]
    covered = defaultdict(set)
    for key, start, stop in intervals:
        covered[key].update(range(start, stop))
    gaps_df = first_gap(stored(intervals, "key INT, start LONG, stop LONG"), "key")
    assert collect_sorted(gaps_df) == [
        (key, min(set(range(300)) - covered[key])) for key in range(400)
    ]


def test_lists_are_complete_and_sorted_across_chunks(stored, rng):
    words = ["", "a", "ab", "abc", "abd", "b", "B,", "\U0001f3b5"]
    rows = [("many", rng.choice(words), rng.randint(1, 3)) for _ in range(200)]
    df = stored([*rows, ("none", None, 1)], "key STRING, word STRING, n INT")
    repeated_words = sorted(word for _, word, n in rows for _ in range(n))
    assert collect_sorted(
        sorted_list_per_key(df, ["key"], "word", piece_length=2, copies="n")
    ) == [
        ("many", ",".join(repeated_words)),
        ("none", ""),
    ]
    assert collect_sorted(
        sorted_list_per_key(df, ["key"], "word", piece_length=1, separator=" | ")
    ) == [
        ("many", " | ".join(sorted(words))),
        ("none", ""),
    ]


def test_histogram_matches_numpy(stored, rng):
    values = [rng.randrange(3, 68) for _ in range(500)] + [3, 67]
    counts, edges = np.histogram(values, 16)
    histogram_df = histogram(
        stored([(value,) for value in [*values, None]], "x INT"), "x", 16
    )
    assert collect_sorted(histogram_df) == list(
        zip(range(16), edges, edges[1:], counts)
    )


def test_histogram_of_constant_column_uses_unit_range(stored):
    histogram_df = histogram(stored([(4,), (4,)], "x INT"), "x", 2)
    assert collect_sorted(histogram_df) == [(0, 3.5, 4.0, 0), (1, 4.0, 4.5, 2)]


def test_deduplicate_within_batches_keeps_distinct_rows_per_batch(spark):
    df = spark.range(60_000, numPartitions=2).selectExpr("nullif(id % 3, 0) AS x")
    assert Counter(collect_sorted(deduplicate_within_batches(df))) == {
        (1,): 6,
        (2,): 6,
        (None,): 6,
    }


def test_upsert_replaces_entire_rows(stored):
    existing_df = stored([("a", 1), ("b", 2)], "key STRING, x INT")
    updates_df = stored([("b", None), ("c", 3)], "key STRING, x INT")
    expected = [("a", 1, "kept"), ("b", None, "replaced"), ("c", 3, "inserted")]
    assert collect_sorted(upsert(existing_df, updates_df, "key")) == expected


def test_connected_components_handles_long_chains_and_hubs(stored, rng):
    nodes = [f"{n:04d}" for n in rng.sample(range(3_000), 3_000)]
    chain_nodes = nodes[:600]
    star_nodes = nodes[600:1_600]
    other_nodes = nodes[1_600:]
    edges = [*pairwise(chain_nodes), *((max(star_nodes), node) for node in star_nodes)]
    edges += [
        (rng.choice(other_nodes), rng.choice(other_nodes)) for _ in range(600)
    ] + [("lone", "lone")]
    rng.shuffle(edges)
    components_df = connected_components(stored(edges, "a STRING, b STRING"))
    assert dict(collect_sorted(components_df)) == reference_components(edges)


def list_scratch_tables(spark, prefix):
    return set(Path(spark.conf.get("spark.checkpoint.dir")).glob(f"*/{prefix}-*"))


def test_connected_components_retains_only_final_scratch_table(spark, stored, rng):
    existing_tables = list_scratch_tables(spark, "links")
    edges = list(pairwise(rng.sample(range(200), 200)))
    components_df = connected_components(stored(edges, "a INT, b INT").repartition(8))
    assert len(list_scratch_tables(spark, "links") - existing_tables) == 1
    assert collect_sorted(components_df) == [(node, 0) for node in range(200)]


def test_rolling_table_preserves_previous_state_after_failed_write(spark):
    table = RollingTable("state")
    state_df = table.replace(spark.range(3))
    with pytest.raises(Exception, match="stopped by the test"):
        table.replace(
            state_df.select(raise_error("stopped by the test").cast("long").alias("id"))
        )
    assert collect_sorted(
        table.replace(state_df.select((col("id") * 2).alias("id")))
    ) == [(0,), (2,), (4,)]


def generate_random_sets(rng):
    """Generate clusters of near-duplicate sets from common and rare tokens.

    The result includes exact duplicates and one oversized cluster.
    """
    unique_tokens = count(1_000)
    sets = []
    for cluster_id in range(40):
        base = {
            int(rng.paretovariate(0.4)) % 500 for _ in range(rng.choice([4, 8, 14, 60]))
        }
        for _ in range(250 if cluster_id == 0 else rng.randrange(1, 6)):
            keep_probability = rng.choice([1, 1, 0.9, 0.6])
            variant = {token for token in base if rng.random() < keep_probability}
            variant |= set(range(600, 612)) if cluster_id == 0 else set()
            sets.append(
                variant
                | {next(unique_tokens) for _ in range(rng.choice([0, 0, 2, len(base)]))}
            )
    rng.shuffle(sets)
    return {f"s{n:03d}": tokens for n, tokens in enumerate(sets)}


def brute_force_similar_pairs(sets, threshold):
    return [
        (a, b, len(sets[a]), len(sets[b]), overlap)
        for a, b in combinations(sorted(sets), 2)
        if (overlap := len(sets[a] & sets[b])) >= threshold.min_shared
        and overlap >= threshold.min_jaccard * len(sets[a] | sets[b])
    ]


@pytest.fixture
def members_of(stored):
    return lambda sets: stored(
        [(set_id, token) for set_id in sets for token in sets[set_id]],
        "set_id STRING, token INT",
    )


@pytest.mark.parametrize(
    "threshold", [HALF_THRESHOLD, SimilarityThreshold(Fraction(4, 5), 2)]
)
def test_similar_pairs_and_groups_match_brute_force(
    members_of, rng, threshold, monkeypatch
):
    monkeypatch.setattr(prefix_filter, "_TOKENS_PER_PIECE", 7)
    monkeypatch.setattr(similarity, "AFFORDABLE_MEETINGS", 0)
    sets = generate_random_sets(rng)
    expected = brute_force_similar_pairs(sets, threshold)
    members_df = members_of(sets)
    assert (
        collect_sorted(similarity.find_similar_pairs(members_df, threshold)) == expected
    )
    groups_df = similarity.find_similar_groups(members_df, threshold)
    assert dict(collect_sorted(groups_df)) == reference_components(
        pair[:2] for pair in expected
    )


def test_dissimilar_sets_with_same_shared_tokens_are_grouped_only_transitively(
    members_of,
):
    def add_unique_tokens(core, start):
        return {*core, *range(start, start + 6)}

    core = set(range(6))
    other_core = set(range(10, 16))
    sets = {
        "a": add_unique_tokens(core, 100),
        "b": add_unique_tokens(core, 200),
        "core": core,
    }
    sets |= {
        "x": add_unique_tokens(other_core, 300),
        "y": add_unique_tokens(other_core, 400),
    }
    groups_df = similarity.find_similar_groups(members_of(sets), HALF_THRESHOLD)
    assert collect_sorted(groups_df) == [("a", "a"), ("b", "a"), ("core", "a")]


def test_fingerprint_collisions_do_not_cause_false_matches(members_of, monkeypatch):
    monkeypatch.setattr(prefix_filter, "_token_hash", lambda: lit(0))
    sets = {
        "a": set(range(6)),
        "b": set(range(6)),
        "x": set(range(10, 16)),
        "y": set(range(10, 16)),
    }
    assert collect_sorted(
        similarity.find_similar_pairs(members_of(sets), HALF_THRESHOLD)
    ) == brute_force_similar_pairs(sets, HALF_THRESHOLD)


def test_candidate_verification_distributes_hot_set_across_partitions(stored, rng):
    sets = {"hub": set(range(30))} | {
        f"s{n}": set(rng.sample(range(45), 20)) for n in range(4_000)
    }
    tokens = [
        (set_id, len(members), token, 2)
        for set_id, members in sets.items()
        for token in members
    ]
    tokens = stored(tokens, "set_id STRING, size LONG, token INT, frequency LONG")
    candidates_df = stored(
        [("hub", set_id, 30, 20, 0, 0) for set_id in sets if set_id != "hub"],
        "a STRING, b STRING, a_size LONG, b_size LONG, counted_to LONG, in_both LONG",
    )
    partition_counts_df = (
        prefix_filter.join_left_set_tokens(candidates_df, tokens)
        .groupBy(spark_partition_id())
        .count()
    )
    assert (
        max(row_count for _, row_count in partition_counts_df.collect())
        < 0.3 * 4_000 * 30
    )
    overlaps = {
        set_id: len(members & sets["hub"])
        for set_id, members in sets.items()
        if set_id != "hub"
    }
    confirmed_df = prefix_filter.confirmed_pairs(candidates_df, tokens, HALF_THRESHOLD)
    assert dict(collect_sorted(confirmed_df, "b", "in_both")) == {
        b: n for b, n in overlaps.items() if 3 * n >= 50
    }


def test_near_duplicates_are_grouped_without_comparing_all_pairs(
    members_of, rng, monkeypatch
):
    sets = {f"s{n:04d}": set(rng.sample(range(40), 34)) for n in range(1_500)}
    candidate_counts = []

    def confirmed_pairs_spy(candidates, tokens, threshold):
        candidate_counts.append(candidates.count())
        return prefix_filter.confirmed_pairs(candidates, tokens, threshold)

    monkeypatch.setattr(similarity, "confirmed_pairs", confirmed_pairs_spy)
    groups_df = similarity.find_similar_groups(members_of(sets), HALF_THRESHOLD)
    assert Counter(group for _, group in collect_sorted(groups_df)) == {
        "s0000": len(sets)
    }
    assert sum(candidate_counts) < 10 * len(sets)


def test_hash_encoder_assigns_unique_codes_despite_collisions(spark):
    names_df = spark.createDataFrame(
        [(f"name{n}",) for n in range(12)] + [(None,)], "name STRING"
    )
    codes = dict(
        collect_sorted(
            names_df.select(
                "name", build_hash_encoder(names_df, ["name"], bits=5)("name")
            )
        )
    )
    assert codes.pop(None) is None
    assert len(set(codes.values())) == 12 and set(codes.values()) <= set(range(32))
