"""Weighted source mixing into shards that are each a representative sample of the mix.

1. Shuffle each source's documents with a seed, and repeat them until they reach its target.
2. Split that stream into blocks of words. The block count is the source's *quota*.
3. Split the quotas down a binary tree of shards using multivariate hypergeometric draws. Each shard
   gets an exact number of blocks, with the same source distribution as under a global shuffle.
4. Each shard takes its blocks from a permutation of the source's blocks, starting after those of
   earlier shards, and shuffles their documents.

Each task traverses only the branches leading to its own shards, so none holds the full allocation.
Only one number per source is collected, and text is not shuffled until the plan is complete.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    expr,
    least,
    lit,
    posexplode,
    regexp_count,
    row_number,
    struct,
    xxhash64,
)

from trackloom.llm.batches import positions_within_segments
from trackloom.llm.corpus import document_key, sanitize_text
from trackloom.operators.numbering import with_running_total
from trackloom.sources.scratch import materialize

# The source table is broadcast, so inputs with more distinct sources are rejected.
MAX_SOURCES = 1_000_000

# NumPy's sampler needs fewer than a billion items. The block size grows to stay within this limit.
_MAX_BLOCKS = 900_000_000

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Mix:
    """A complete mixing plan.

    ``draws`` has one row each time a document is sampled: its ``key``, the zero-based ``epoch``,
    the ``block`` within its source, its ``shard`` and its zero-based ``position`` in that shard.
    """

    docs: DataFrame
    sizes: DataFrame
    sources: DataFrame
    draws: DataFrame

    def documents(self) -> DataFrame:
        """Return the unchanged input rows once per draw, partitioned by shard in position order."""
        keyed_rows = self.docs.select(
            _document_source_key().alias("key"), struct("*").alias("row")
        )
        sampled = keyed_rows.join(self.draws, "key").select("shard", "position", "row")
        return (
            sampled.repartition("shard")
            .sortWithinPartitions("shard", "position")
            .select("row.*")
        )

    def usage(self) -> DataFrame:
        """Return each row's ``size`` and words ``taken``, and its source's size and ``target``."""
        draw_counts = self.draws.groupBy("key").count()
        sampled_words = col("size") * coalesce("count", lit(0))
        return (
            self.sizes.join(draw_counts, "key", "left")
            .join(broadcast(self.sources), col("key.source").eqNullSafe(col("source")))
            .select(
                "key.doc_id",
                "size",
                "source_size",
                "target",
                sampled_words.alias("taken"),
                "source",
            )
        )


class BlockAllocation(NamedTuple):
    """Per-source block counts for a range of shards (``blocks``) and for all ``earlier`` shards."""

    sources: np.ndarray
    blocks: np.ndarray
    earlier: np.ndarray


def mix_sources(
    docs: DataFrame,
    weight_fn: Callable[[Sequence[str | None]], Sequence[float]],
    *,
    volume: float = 1.0,
    max_epochs: int = 1,
    block_words: int = 2_048,
    blocks_per_shard: int = 128,
    seed: int = 0,
) -> Mix:
    """Plan a mix of ``volume`` times the corpus word count, in at most ``max_epochs`` epochs.

    ``weight_fn`` receives the sources in code point order, nulls last, and returns their weights.
    Documents are never split, and a source deviates from its target by at most half a document.
    The result is deterministic for a given ``seed`` and input, regardless of row order.

    A null source or ``doc_id`` is treated as a regular value. Null or empty text has size 0, and a
    source with no words contributes nothing. Rows with the same id, source and text are all counted
    and sampled together. Other columns do not affect the plan. Empty input produces an empty mix.
    """
    spark = docs.sparkSession
    word_count = regexp_count(sanitize_text(), lit(_WORD_PATTERN)).cast("long")
    sizes = materialize(
        docs.select(_document_source_key().alias("key"), word_count.alias("size")),
        "sizes",
    )
    source_sizes = _collect_source_sizes(sizes)
    words_per_source = list(source_sizes.values())
    targets = allocate_source_targets(
        words_per_source, weight_fn(list(source_sizes)), volume, max_epochs
    )
    sources = _build_source_table(spark, source_sizes, targets)

    block_words = max(block_words, math.ceil(sum(targets) / _MAX_BLOCKS))
    quotas = np.array(
        [math.ceil(Fraction(round(t), block_words)) for t in targets], np.int64
    )
    shards = math.ceil(quotas.sum() / blocks_per_shard)
    block_assignments = spark.range(shards).mapInArrow(
        partial(_assign_blocks_to_shards, quotas, shards, seed),
        "source_no BIGINT, block BIGINT, shard BIGINT",
    )
    shard_window = Window.partitionBy("shard").orderBy(
        xxhash64(lit(seed), "epoch", "key"), "key"
    )
    # Force a sort-merge join. Spark would otherwise estimate the size of the block assignments
    # from the small shard count and broadcast them.
    draws = (
        _build_source_streams(sizes, sources, seed)
        .withColumn("block", expr(f"place div {block_words}"))
        .join(block_assignments.hint("merge"), ["source_no", "block"])
        .withColumn("position", row_number().over(shard_window) - 1)
        .select("key", "epoch", "block", "shard", "position")
    )
    return Mix(docs, sizes, sources, draws)


def allocate_source_targets(
    sizes: Sequence[int], weights: Sequence[float], volume: float, max_epochs: int
) -> list[Fraction]:
    """Allocate word targets by weight, redistributing any excess over a source's ``max_epochs``."""
    if len(weights) != len(sizes) or min([volume, max_epochs, *weights]) < 0:
        raise ValueError(
            "Give one weight per source, and no negative weight, volume or epochs"
        )
    targets = [Fraction(0)] * len(sizes)
    nonzero_weights = {
        i: Fraction(weight) for i, weight in enumerate(weights) if weight
    }
    remaining_words = Fraction(volume) * sum(sizes)
    remaining_weight = sum(nonzero_weights.values())
    for i in sorted(nonzero_weights, key=lambda i: sizes[i] / nonzero_weights[i]):
        targets[i] = min(
            remaining_words * nonzero_weights[i] / remaining_weight,
            Fraction(max_epochs * sizes[i]),
        )
        remaining_words -= targets[i]
        remaining_weight -= nonzero_weights[i]
    return targets


def split_quotas(
    quotas: np.ndarray, shards: int, shard_range: range, seed: int
) -> Iterator[tuple[int, BlockAllocation]]:
    """Yield each shard in ``shard_range`` with its block allocation, in order.

    Each tree node seeds its draw with its own range, so all tasks below it compute the same split.
    A node tracks only the sources that have blocks in it, which keeps the many lower nodes cheap.
    """
    total_blocks = int(quotas.sum())

    def split_range(
        start: int, stop: int, allocation: BlockAllocation
    ) -> Iterator[tuple[int, BlockAllocation]]:
        if stop <= shard_range.start or shard_range.stop <= start:
            return
        sources, block_counts, offsets = (
            column[allocation.blocks > 0] for column in allocation
        )
        if stop - start == 1:
            yield start, BlockAllocation(sources, block_counts, offsets)
            return
        middle = (start + stop) // 2
        left_capacity = total_blocks * middle // shards - total_blocks * start // shards
        left_counts = np.random.default_rng(
            [seed, start, stop]
        ).multivariate_hypergeometric(block_counts, left_capacity)
        yield from split_range(
            start, middle, BlockAllocation(sources, left_counts, offsets)
        )
        yield from split_range(
            middle,
            stop,
            BlockAllocation(sources, block_counts - left_counts, offsets + left_counts),
        )

    return split_range(
        0,
        shards,
        BlockAllocation(np.arange(len(quotas)), quotas, np.zeros_like(quotas)),
    )


def _document_source_key() -> Column:
    return document_key().withField("source", col("source"))


def _collect_source_sizes(sizes: DataFrame) -> dict[str | None, int]:
    rows = (
        sizes.groupBy("key.source").agg(F.sum("size")).limit(MAX_SOURCES + 1).collect()
    )
    if len(rows) > MAX_SOURCES:
        raise ValueError(f"There are more than {MAX_SOURCES} sources; group them first")
    return dict(sorted(rows, key=lambda row: (row.source is None, row.source)))


def _build_source_table(
    spark: SparkSession, sizes: Mapping[str | None, int], targets: Sequence[Fraction]
) -> DataFrame:
    columns = {
        "source": pa.array(list(sizes), pa.string()),
        "source_no": pa.array(range(len(sizes)), pa.int64()),
        "source_size": pa.array(list(sizes.values()), pa.int64()),
        "target": pa.array(map(float, targets), pa.float64()),
        "wanted": pa.array(map(round, targets), pa.int64()),
    }
    return spark.createDataFrame(pa.table(columns))


def _build_source_streams(sizes: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """Return each sampled ``key`` and ``epoch`` with its word offset (``place``) in its stream.

    The final partial epoch takes documents while they fit, then the one that best fills the gap.
    """
    active_sources = broadcast(sources.filter("wanted > 0"))
    documents = (
        sizes.groupBy("key")
        .agg(F.sum("size").alias("size"))
        .join(active_sources, col("key.source").eqNullSafe(col("source")))
        .select("source_no", "key", "size", "wanted")
    )
    sort_keys = [xxhash64(lit(seed), "key"), col("key")]
    doc_offsets = with_running_total(
        documents, ["source_no"], sort_keys, col("size")
    ).selectExpr(
        "*",
        "running_total - size AS start",
        "wanted div total AS full_epochs",
        "wanted % total AS rest",
    )
    doc_offsets = materialize(doc_offsets, "streams")
    fits_partial_epoch = (col("running_total") <= col("rest")) & (col("rest") > 0)

    n_epochs = (col("full_epochs") + fits_partial_epoch.cast("int")).cast("int")
    stream_offset = least(col("epoch") * col("total") + col("start"), col("wanted") - 1)
    epoch_draws = doc_offsets.select(
        "*", posexplode(array_repeat(lit(0), n_epochs)).alias("epoch", "_")
    )

    overflow_docs = doc_offsets.filter(~fits_partial_epoch & (col("rest") > 0))
    gaps = overflow_docs.groupBy("source_no").agg(
        F.max(col("rest") - col("start")).alias("gap")
    )
    gap_error = F.abs(col("size") - col("gap"))
    candidate = struct(
        gap_error.alias("miss"),
        "key",
        col("full_epochs").cast("int").alias("epoch"),
        (col("wanted") - col("gap")).alias("place"),
    )
    best_fit_draws = (
        overflow_docs.join(broadcast(gaps), "source_no")
        .filter(gap_error < col("gap"))
        .groupBy("source_no")
        .agg(F.min(candidate).alias("best"))
        .select("source_no", "best.key", "best.epoch", "best.place")
    )
    return epoch_draws.select(
        "source_no", "key", "epoch", stream_offset.alias("place")
    ).union(best_fit_draws)


def _assign_blocks_to_shards(
    quotas: np.ndarray, shards: int, seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the block assignments for each batch of consecutive shard ids.

    A source's i-th draw is block ``(i * stride + shift) % quota``, which permutes its blocks.
    """
    moduli = np.maximum(quotas, 1)
    strides, shifts = np.random.default_rng(seed).integers(
        moduli, size=(2, len(quotas))
    )
    while (not_coprime := np.gcd(strides, moduli) > 1).any():
        strides += not_coprime
    for batch in filter(len, batches):
        shard_range = range(batch["id"][0].as_py(), batch["id"][-1].as_py() + 1)
        for shard, allocation in split_quotas(quotas, shards, shard_range, seed):
            source_idx = np.repeat(allocation.sources, allocation.blocks)
            draw_idx = np.repeat(
                allocation.earlier, allocation.blocks
            ) + positions_within_segments(allocation.blocks)
            block_idx = (draw_idx * strides[source_idx] + shifts[source_idx]) % quotas[
                source_idx
            ]
            yield pa.record_batch(
                {
                    "source_no": source_idx,
                    "block": block_idx,
                    "shard": np.full(len(block_idx), shard),
                }
            )
