"""Tests for source target allocation, quota splitting across shards, and the resulting mix."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import samples
from tests.support import collect_sorted
from trackloom.llm.mixing import (
    _assign_blocks_to_shards,
    mix_sources,
    allocate_source_targets,
    split_quotas,
)
from trackloom.llm.recipe import build_training_mix


def reference_quotas(sizes, weights, total, max_epochs):
    """Cap targets at the epoch limit and redistribute the excess until none exceeds it."""
    capped = set()
    while True:
        remaining = total - sum(max_epochs * sizes[i] for i in capped)
        uncapped_weight = sum(w for i, w in enumerate(weights) if i not in capped)
        targets = [
            (
                max_epochs * size
                if i in capped
                else remaining * weights[i] / uncapped_weight
            )
            for i, size in enumerate(sizes)
        ]
        over_limit = {
            i for i, target in enumerate(targets) if target > max_epochs * sizes[i]
        }
        if not over_limit:
            return targets
        capped |= over_limit


def count_shard_blocks(quotas, n_shards, shard, seed):
    """Return the block offsets of a shard's sources and its block count for every source."""
    ((_, allocation),) = split_quotas(quotas, n_shards, range(shard, shard + 1), seed)
    block_counts = np.bincount(
        allocation.sources, allocation.blocks, len(quotas)
    ).astype(np.int64)
    return allocation.earlier, block_counts


@given(
    st.lists(
        st.tuples(st.integers(0, 1_000), st.integers(1, 3)), min_size=1, max_size=8
    )
)
def test_redistributes_excess_from_capped_sources(sources):
    sizes, weights = zip(*sources, strict=True)
    targets = [
        float(target) for target in allocate_source_targets(sizes, weights, 1.5, 2)
    ]
    assert targets == pytest.approx(
        reference_quotas(sizes, weights, 1.5 * sum(sizes), 2)
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 300), min_size=1, max_size=5), st.integers(1, 13))
def test_splits_quotas_exactly_and_evenly_across_shards(quotas, n_shards):
    assigned = np.zeros(len(quotas), np.int64)
    for shard in range(n_shards):
        offsets, block_counts = count_shard_blocks(
            np.array(quotas), n_shards, shard, seed=1
        )
        assert offsets.tolist() == assigned[block_counts > 0].tolist()
        assert abs(block_counts.sum() - sum(quotas) / n_shards) < 1
        assigned += block_counts
    assert assigned.tolist() == quotas


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 60), min_size=1, max_size=30),
    st.integers(1, 13),
    st.integers(1, 5),
)
def test_assigns_each_block_once_regardless_of_task_count(quotas, n_shards, n_tasks):
    def assign_blocks(n_partitions):
        return [
            tuple(row.values())
            for ids in np.array_split(np.arange(n_shards), n_partitions)
            for batch in _assign_blocks_to_shards(
                np.array(quotas), n_shards, 1, [pa.record_batch({"id": ids})]
            )
            for row in batch.to_pylist()
        ]

    all_blocks = [
        (source, block) for source, quota in enumerate(quotas) for block in range(quota)
    ]
    assert sorted(row[:2] for row in assign_blocks(n_tasks)) == all_blocks
    assert assign_blocks(n_tasks) == assign_blocks(1)


def test_shard_block_count_has_hypergeometric_mean_and_variance():
    counts = [
        count_shard_blocks(np.array([300, 700]), 10, 6, seed)[1][0]
        for seed in range(2_000)
    ]
    assert np.mean(counts) == pytest.approx(30, abs=0.4)
    assert np.var(counts) == pytest.approx(100 * 0.3 * 0.7 * 900 / 999, rel=0.1)


def test_sources_reach_their_targets_and_every_shard_is_mixed(spark, as_on_a_cluster):
    rng = random.Random(0)
    rows = [(i, "w " * rng.randint(1, 60), rng.choice("aaaabbc")) for i in range(2_000)]

    def build_mix(n_partitions):
        docs_df = samples.documents(spark, rows, n_partitions)
        options = {"block_words": 100, "blocks_per_shard": 64}
        return mix_sources(
            docs_df, lambda _: [1, 2, 3], volume=1.2, max_epochs=2, **options
        )

    mix = build_mix(3)
    usage = mix.usage().collect()
    for source in "abc":
        source_rows = [row for row in usage if row.source == source]
        assert sum(row.taken for row in source_rows) == pytest.approx(
            source_rows[0].target, abs=1
        )
        epochs = {row.taken / row.size for row in source_rows}
        assert epochs == {"a": {0, 1}, "b": {2}, "c": {2}}[source]

    draws = collect_sorted(mix.draws, "shard", "position", "key.doc_id", "key.source")
    for shard in range(draws[-1][0] + 1):
        shard_rows = [row for row in draws if row[0] == shard]
        assert [row[1] for row in shard_rows] == list(range(len(shard_rows)))
        assert {row[3] for row in shard_rows[:60]} == set("abc")
    assert (
        collect_sorted(
            build_mix(5).draws, "shard", "position", "key.doc_id", "key.source"
        )
        == draws
    )


def test_edge_case_documents_are_sized_and_sampled_whole(spark):
    rows = [*samples.make_edge_case_rows(), (999, " ", "silent")]
    docs_df = samples.with_conflicting_columns(samples.documents(spark, rows))
    mix = build_training_mix(docs_df)
    usage = mix.usage().collect()
    mixed_df = mix.documents()

    def count_words(text):
        return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))

    assert Counter((r.doc_id, r.size, r.source) for r in usage) == Counter(
        (doc_id, count_words(text), source) for doc_id, text, source in rows
    )
    sources = ["Web", "books", "silent", "web", None]
    sizes = [
        sum(row.size for row in usage if row.source == source) for source in sources
    ]
    sampled_rows = mixed_df.collect()
    targets = reference_quotas(sizes, [3, 1, 2, 3, 1], 1.5 * sum(sizes), 2)
    for source, source_size, target in zip(sources, sizes, targets, strict=True):
        source_rows = [row for row in usage if row.source == source]
        assert {(row.source_size, row.target) for row in source_rows} == {
            (source_size, target)
        }
        sampled_words = sum(row.taken for row in source_rows)
        assert (
            abs(sampled_words - target)
            <= max(row.size for row in source_rows) / 2 + 0.5
        )
        assert sampled_words == sum(
            count_words(row.text) for row in sampled_rows if row.source == source
        )
    assert all(row.taken in (0, row.size, 2 * row.size) for row in usage)
    assert mixed_df.columns == docs_df.columns and set(sampled_rows) <= set(
        docs_df.collect()
    )


@pytest.mark.parametrize("rows", [[], [(1, None, "a"), (2, "", None)]])
def test_corpus_without_words_produces_empty_mix(spark, rows):
    mix = build_training_mix(samples.documents(spark, rows))
    assert mix.documents().isEmpty()
    assert collect_sorted(mix.usage(), "doc_id", "target", "taken") == [
        (row[0], 0, 0) for row in rows
    ]
