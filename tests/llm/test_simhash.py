"""Tests for SimHash fingerprints, bit-sliced comparison and grouping against reference code."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm import samples
from trackloom.llm.bit_slices import find_hamming_pairs
from trackloom.llm.simhash import (
    drop_near_duplicates,
    find_fingerprint_pairs,
    find_near_duplicate_groups,
)
from trackloom.sources.scratch import materialize


def reference_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1)) if words
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_groups(fingerprints):
    groups = []
    for value in set(fingerprints):
        connected = [
            group
            for group in groups
            if any((value ^ v).bit_count() <= 2 for v in group)
        ]
        groups = [group for group in groups if group not in connected] + [
            {value}.union(*connected)
        ]
    return groups


def make_similar_fingerprints(size, seed=0):
    """Generate distinct fingerprints within a small Hamming distance of each other."""
    rng = random.Random(seed)
    values = [rng.getrandbits(64)]
    while len(values) < size:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 3)))
        values = list(dict.fromkeys([*values, rng.choice(values[:8]) ^ flip_mask]))
    return values


def make_near_duplicates():
    """Generate documents that each differ from the previous one by a single word."""
    words = samples.generate_text("chain", 900).split()
    rows = []
    for i in range(25):
        words[30 * i] = f"edit{i}"
        rows.append((500 - i, " ".join(words), "web"))
    return rows


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7])
def test_hamming_pairs_match_brute_force(radius):
    values = make_similar_fingerprints(200) + make_similar_fingerprints(3)
    bucket_ends = np.repeat([1, 64, 203], [1, 63, 139])
    pair_batches = find_hamming_pairs(
        np.array(values, np.uint64), bucket_ends, range(1, 64), radius
    )
    assert sorted(
        pair for batch in pair_batches for pair in zip(*batch, strict=True)
    ) == [
        (i, j)
        for i, j in combinations(range(len(values)), 2)
        if j < bucket_ends[i] and ((values[i] ^ values[j]) >> 1).bit_count() <= radius
    ]


@pytest.mark.parametrize("bucket_limit", [8_192, 20])
def test_splitting_oversized_buckets_preserves_all_pairs(
    spark, as_on_a_cluster, bucket_limit
):
    values = make_similar_fingerprints(300) + make_similar_fingerprints(40, seed=1)
    signed_rows = [(value - (value >> 63 << 64),) for value in values]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 37)
    try:
        fingerprints_df = spark.createDataFrame(signed_rows, "fingerprint BIGINT")
        pairs = find_fingerprint_pairs(fingerprints_df, 2, bucket_limit).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert {frozenset(value % 2**64 for value in pair) for pair in pairs} == {
        frozenset((a, b))
        for a, b in combinations(values, 2)
        if (a ^ b).bit_count() <= 2
    }


def test_groups_are_transitive_and_deduplicate_to_one_row_each(spark, as_on_a_cluster):
    rows = samples.make_edge_case_rows() + make_near_duplicates()
    docs_df = samples.with_conflicting_columns(samples.documents(spark, rows))
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text, _ in rows]
    groups = reference_groups(value for _, value in fingerprints)
    assert any(
        (a ^ b).bit_count() > 2 for group in groups for a, b in combinations(group, 2)
    )

    def get_component_id(value):
        (group,) = (group for group in groups if value in group)
        return min(
            (doc_id for doc_id, v in fingerprints if v in group and doc_id is not None),
            default=None,
        )

    actual = find_near_duplicate_groups(docs_df).collect()
    assert Counter(
        (doc_id, value % 2**64, component) for doc_id, value, component in actual
    ) == Counter(
        (doc_id, value, get_component_id(value)) for doc_id, value in fingerprints
    )
    deduplicated = drop_near_duplicates(docs_df).collect()
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        get_component_id(min(group)) for group in groups
    )
    assert set(deduplicated) <= set(docs_df.collect())


def test_deduplication_shuffles_text_only_once(spark, as_on_a_cluster):
    docs_df = materialize(samples.documents(spark, [(1, "a"), (2, "b")]), "documents")
    plan = drop_near_duplicates(docs_df)._jdf.queryExecution().executedPlan().toString()
    # Expect one shuffle for the document text and one for the retained keys.
    assert len(re.findall(r"Exchange hashpartitioning\(\S*key#[^#\n]*\n", plan)) == 2


def test_empty_input_produces_no_groups(spark):
    empty_df = samples.documents(spark, [])
    assert (
        find_near_duplicate_groups(empty_df).isEmpty()
        and drop_near_duplicates(empty_df).isEmpty()
    )
