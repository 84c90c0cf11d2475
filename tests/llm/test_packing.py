"""Tests for histogram-based sequence packing against a best-fit-decreasing reference."""

from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm import samples
from trackloom.llm.packing import (
    split_into_pieces,
    assemble_sequences,
    pack_pieces,
    plan_best_fit,
)
from trackloom.llm.tokenizing import Vocabulary


def best_fit_loads(lengths, capacity):
    loads = []
    for length in sorted(lengths, reverse=True):
        candidate_bins = [
            i for i, load in enumerate(loads) if load + length <= capacity
        ]
        if candidate_bins:
            loads[max(candidate_bins, key=loads.__getitem__)] += length
        else:
            loads.append(length)
    return loads


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 30)))
def test_plan_matches_best_fit_decreasing(histogram):
    loads = Counter()
    for slots in plan_best_fit(histogram, 24):
        for slot in range(slots.pieces):
            seq_index, position = divmod(slot, slots.per_sequence)
            assert (
                loads[slots.first_sequence + seq_index]
                == slots.first_offset + position * slots.length
            )
            loads[slots.first_sequence + seq_index] += slots.length
    assert [loads[i] for i in range(len(loads))] == best_fit_loads(
        Counter(histogram).elements(), 24
    )


def test_plan_size_does_not_grow_with_piece_counts():
    assert (
        len(
            plan_best_fit(
                {length: 10**12 + length for length in range(1, 2_049)}, 2_048
            )
        )
        < 10_000
    )


def test_packs_every_token_exactly_once(spark, as_on_a_cluster):
    vocabulary = Vocabulary.load("word_bpe_49k.json")
    rows = samples.make_edge_case_rows()
    capacity = 128
    docs_df = samples.with_conflicting_columns(samples.documents(spark, rows))
    pieces_df = split_into_pieces(docs_df, vocabulary, capacity)
    packed_df = pack_pieces(
        pieces_df.withColumns({"offset": lit(-1), "row": lit("kept")}), capacity
    )
    packed_rows = packed_df.orderBy("sequence_id", "offset").collect()

    expected = Counter()
    for doc_id, text, _ in rows:
        ids = samples.reference_token_ids(vocabulary, text)
        for piece, start in enumerate(range(0, len(ids), capacity)):
            expected[doc_id, piece, start, "kept", *ids[start : start + capacity]] += 1
    actual = Counter(
        (p.doc_id, p.piece, p.start, p.row, *samples.unpack_token_ids(p.ids))
        for p in packed_rows
    )
    assert actual == expected

    sequences = defaultdict(list)
    for piece in packed_rows:
        assert piece.offset == len(sequences[piece.sequence_id])
        sequences[piece.sequence_id] += samples.unpack_token_ids(piece.ids)
    loads = [len(sequences[i]) for i in range(len(sequences))]
    assert loads == best_fit_loads([piece.length for piece in packed_rows], capacity)
    assembled_rows = assemble_sequences(packed_df).collect()
    assert {
        row.sequence_id: samples.unpack_token_ids(row.ids) for row in assembled_rows
    } == sequences


def test_empty_input_produces_no_pieces(spark):
    pieces_df = split_into_pieces(
        samples.documents(spark, []), Vocabulary.load("word_bpe_49k.json"), 8
    )
    assert pack_pieces(pieces_df, 8).isEmpty()


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_piece_length(length):
    with pytest.raises(ValueError, match="from 1 to 8"):
        plan_best_fit({length: 1}, 8)
