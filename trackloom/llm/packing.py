"""Best-fit packing of documents into fixed-capacity training sequences.

Only documents longer than a sequence are split (Ding et al., "Fewer Truncations Improve Language
Modeling", 2024). Packing is planned on the histogram of piece lengths (Krell et al., "Efficient
Sequence Packing without Cross-contamination", 2021), so the result matches best-fit-decreasing over
the whole corpus while the plan size depends only on the capacity.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    xxhash64,
)

from trackloom.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    positions_within_segments,
)
from trackloom.llm.corpus import sanitize_text
from trackloom.llm.tokenizing import EncodeFn, Vocabulary
from trackloom.operators.numbering import with_ordinal
from trackloom.sources.scratch import materialize

_PIECES_SCHEMA = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"


class SlotRange(NamedTuple):
    """Slots for pieces of one length, ``per_sequence`` in each of a range of sequences."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def split_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int
) -> DataFrame:
    """Tokenize each document into pieces of ``capacity`` tokens. The last piece may be shorter.

    Each piece has a ``doc_id``, a zero-based ``piece`` index, its ``start`` offset in the document,
    its ``length`` and its token ``ids`` (binary: unsigned 32-bit integers, little-endian).

    Rows are split independently, even if ``doc_id`` is null or duplicated. Null or empty text
    yields one piece containing only the end token. Other columns are ignored. Empty input produces
    empty output.
    """
    texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    encode = vocabulary.for_tasks(docs.sparkSession)
    return texts.mapInArrow(
        partial(_split_partition_into_pieces, encode, capacity), _PIECES_SCHEMA
    )


def pack_pieces(pieces: DataFrame, capacity: int, seed: int = 0) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset`` in that sequence, both gapless from 0.

    Pieces of equal length are assigned slots in an order determined by ``seed``; duplicates each
    get their own slot. Other columns are preserved and shuffled once. Existing ``sequence_id`` and
    ``offset`` columns are replaced. Empty input produces empty output. Raises ``ValueError`` if a
    length is outside 1 to ``capacity``.
    """
    materialized = materialize(
        pieces.drop("sequence_id", "offset").select(
            monotonically_increasing_id().alias("row_no"), struct("*").alias("row")
        ),
        "pieces",
        compression="zstd",
    )
    lengths = materialized.select("row_no", "row.length", "row.doc_id", "row.piece")
    assignments = _assign_slots(lengths, capacity, seed)
    return materialized.join(assignments, "row_no").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its token ``ids`` and piece ``lengths`` in order."""
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    token_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id", token_ids.alias("ids"), col("pieces.length").alias("lengths")
        )
    )


def plan_best_fit(histogram: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Plan a best-fit-decreasing packing from a histogram of piece lengths.

    Sequences with the same layout are processed as one run. Each length adds at most two runs, and
    a sequence holds fewer than ``sqrt(2 * capacity)`` distinct lengths, which bounds the plan size.
    """
    if not all(length and 1 <= length <= capacity for length in histogram):
        raise ValueError(f"Every piece must be from 1 to {capacity} long")
    # Sorted (free space, first sequence, sequence count). The last run holds the unused sequences.
    runs = [(capacity, 0, sum(histogram.values()))]
    plan = []
    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < count:
            free_space, first_sequence, n_sequences = runs.pop(
                bisect_left(runs, (length,))
            )
            per_sequence = min(free_space // length, count - rank)
            n_used = min(n_sequences, (count - rank) // per_sequence)
            plan.append(
                SlotRange(
                    length,
                    rank,
                    n_used * per_sequence,
                    first_sequence,
                    per_sequence,
                    capacity - free_space,
                )
            )
            rank += n_used * per_sequence
            insort(runs, (free_space - per_sequence * length, first_sequence, n_used))
            if n_used < n_sequences:
                insort(
                    runs, (free_space, first_sequence + n_used, n_sequences - n_used)
                )
    return plan


def _assign_slots(lengths: DataFrame, capacity: int, seed: int) -> DataFrame:
    """Assign each piece a sequence and offset based on its rank among pieces of the same length.

    Ranks come from one range-partitioned sort, so a skewed length is spread across many tasks.
    """
    histogram = dict(lengths.groupBy("length").count().limit(capacity + 1).collect())
    plan = plan_best_fit(histogram, capacity)
    sorted_lengths = sorted(histogram)
    rank_offsets = dict(
        zip(
            sorted_lengths,
            lengths_to_offsets([histogram[n] for n in sorted_lengths]),
            strict=False,
        )
    )
    columns = {
        name: [getattr(slot_range, name) for slot_range in plan]
        for name in SlotRange._fields
    }
    columns["shorter_pieces"] = [rank_offsets[slot_range.length] for slot_range in plan]
    slot_ranges = lengths.sparkSession.createDataFrame(
        pa.table(
            {name: pa.array(values, pa.int64()) for name, values in columns.items()}
        )
    )

    tiebreaker = xxhash64(lit(seed), "doc_id", "piece")
    numbered = with_ordinal(lengths, [col("length"), tiebreaker, col("row_no")])
    rank = col("ordinal") - 1 - col("shorter_pieces")
    return (
        numbered.join(broadcast(slot_ranges), "length")
        .withColumn("slot", rank - col("first_rank"))
        .filter("slot >= 0 AND slot < pieces")
        .selectExpr(
            "row_no",
            "first_sequence + slot div per_sequence AS sequence_id",
            "first_offset + slot % per_sequence * length AS offset",
        )
    )


def _split_partition_into_pieces(
    encode: EncodeFn, capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for doc_ids, token_ids, offsets in encode(batches):
        n_tokens = np.diff(offsets)
        n_pieces = (n_tokens + capacity - 1) // capacity
        doc_idx = np.repeat(np.arange(len(doc_ids)), n_pieces)
        piece_idx = positions_within_segments(n_pieces)
        lengths = np.minimum(n_tokens[doc_idx] - piece_idx * capacity, capacity)
        yield pa.record_batch(
            {
                "doc_id": doc_ids.take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": piece_idx * capacity,
                "length": lengths,
                "ids": to_binary_array(token_ids, lengths_to_offsets(lengths)),
            }
        )
