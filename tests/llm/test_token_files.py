"""Tests for per-word tokenization, the PFOR block codec, and token file round trips."""

import json
from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import samples
from trackloom.llm import tokenizing
from trackloom.llm.pfor import BLOCK, decode_blocks, encode_blocks
from trackloom.llm.token_files import read_token_files, write_token_files
from trackloom.llm.token_shard import ShardReader
from trackloom.llm.tokenizing import Encoder, Vocabulary

FRAGMENTS = [*" \n\n\r\t.,'!-/&@asZ9É×éàß中😀\x85\xa0 ́﷐", "'s", "<|endoftext|>", "  "]


@cache
def encoder_of(file_name, as_text):
    vocabulary = Vocabulary.load(file_name, special_tokens_as_text=as_text)
    encoder = Encoder(vocabulary)
    assert encoder._is_word_local
    return vocabulary, encoder


def encode_to_lists(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


@pytest.mark.parametrize("file_name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("as_text", [False, True])
@settings(deadline=None, max_examples=150)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join), min_size=1)
)
def test_per_word_encoding_matches_full_text_encoding(file_name, as_text, texts):
    vocabulary, encoder = encoder_of(file_name, as_text)
    assert encode_to_lists(encoder, texts) == [
        samples.reference_token_ids(vocabulary, text) for text in texts
    ]


def test_full_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "_CACHE_BYTES", 5_000)
    vocabulary = Vocabulary.load("byte_bpe_50k.json")
    encoder = Encoder(vocabulary)
    for seed in range(8):
        text = samples.generate_text(seed, 60)
        assert encode_to_lists(encoder, [text]) == [
            samples.reference_token_ids(vocabulary, text)
        ]


def test_non_word_local_vocabulary_falls_back_to_full_text_encoding():
    definition = json.loads(Vocabulary.load("byte_bpe_50k.json").definition)
    definition["normalizer"] = {"type": "Prepend", "prepend": "_"}
    vocabulary = Vocabulary(json.dumps(definition))
    text = samples.generate_text(0, 50)
    assert encode_to_lists(Encoder(vocabulary), [text]) == [
        samples.reference_token_ids(vocabulary, text)
    ]


@settings(deadline=None)
@given(st.integers(0, 700), st.integers(0, 32), st.integers(0, 32), st.integers(0, 100))
def test_block_encoding_round_trips(size, typical_bits, outlier_bits, percentile):
    rng = np.random.default_rng(size)
    limits = 2 ** np.where(rng.random(size) < 0.1, outlier_bits, typical_bits)
    values = rng.integers(limits).astype(np.uint32)
    assert (
        decode_blocks(*encode_blocks(values, percentile))[:size].tolist()
        == values.tolist()
    )


def test_outlier_is_patched_without_increasing_bit_width():
    values = np.arange(BLOCK, dtype=np.uint32) % 4 + 1_000
    values[5] = 1_000 + (300 << 2) + 1
    data, offsets = encode_blocks(values)
    header = (1_000).to_bytes(4, "little") + bytes([2, 1, 2])
    exception = bytes([5]) + (300).to_bytes(2, "little")
    assert (data.tobytes(), offsets.tolist()) == (
        header + b"\xe4" * 32 + exception,
        [0],
    )


def test_files_contain_all_rows_sorted_by_doc_id(spark, as_on_a_cluster, tmp_path):
    vocabulary = Vocabulary.load("byte_bpe_50k.json")
    rows = samples.make_edge_case_rows()
    location = str(tmp_path / "with space")
    docs_df = samples.with_conflicting_columns(samples.documents(spark, rows))
    manifest = (
        write_token_files(docs_df, location, vocabulary).orderBy("file").collect()
    )
    stored_rows = read_token_files(spark, location).orderBy("start").collect()

    assert Counter(
        (row.doc_id, *samples.unpack_token_ids(row.ids)) for row in stored_rows
    ) == Counter(
        (doc_id, *samples.reference_token_ids(vocabulary, text))
        for doc_id, text, _ in rows
    )
    doc_ids = [row.doc_id for row in stored_rows]
    assert doc_ids == sorted(doc_ids, key=lambda doc_id: (doc_id is None, doc_id))
    assert [row.start for row in stored_rows] == [
        0,
        *np.cumsum([row.n_tokens for row in stored_rows[:-1]]),
    ]
    shard_paths = sorted(Path(location).glob("*.pfor"))
    assert len(shard_paths) > 1
    assert [(f.name, f.stat().st_size) for f in shard_paths] == [
        (r.file, r.n_bytes) for r in manifest
    ]

    corpus = [
        token for row in stored_rows for token in samples.unpack_token_ids(row.ids)
    ]
    with pa.OSFile(str(shard_paths[0])) as file:
        assert ShardReader(file).read(1_000, 1_300).tolist() == corpus[1_000:1_300]


def test_writer_rolls_over_to_new_file_at_token_limit(spark, output):
    docs_df = samples.documents(
        spark, [(i, samples.generate_text(i, 40)) for i in range(6)]
    )
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    try:
        vocabulary = Vocabulary.load("byte_bpe_50k.json")
        manifest_df = write_token_files(docs_df, output, vocabulary, tokens_per_file=10)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert [row.n_documents for row in manifest_df.collect()] == [2, 2, 2]
    stored_rows = read_token_files(spark, output).orderBy("start").collect()
    assert [row.doc_id for row in stored_rows] == list(range(6))


def test_empty_input_writes_no_token_files_and_overwrite_is_rejected(spark, output):
    empty_df = samples.documents(spark, [])
    vocabulary = Vocabulary.load("byte_bpe_50k.json")
    assert write_token_files(empty_df, output, vocabulary).isEmpty()
    assert read_token_files(spark, output).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_files(empty_df, output, vocabulary)


def test_rejects_truncated_file():
    with pytest.raises(ValueError, match="not a complete"):
        ShardReader(pa.BufferReader(b"PFOR"))
