"""Tests for the pipeline and named queries on a small corpus. Insults and secrets are synthetic."""

import hashlib
import zlib
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from tests.llm import samples
from tests.support import stop_before_writing, collect_sorted
from trackloom.llm import queries, recipe
from trackloom.llm.corpus import DOCUMENT_COLUMNS, read_corpus
from trackloom.llm.stages import run_stages
from trackloom.llm.tokenizing import Vocabulary
from trackloom.sources.scratch import materialize
from trackloom.sources.tables import Table

SECRET = "0123456789abcdef01"
TOXIC_IDS = set(range(0, 200, 5))
COPY = 300
SHOUTED_COPY = 301
LEAKY = 302
BLANK = 303


def make_text(doc_id):
    insult = f" You {samples.INSULTS[doc_id % 3]}." if doc_id in TOXIC_IDS else ""
    return f"{samples.generate_text(doc_id, 60)}.{insult}"


TEXTS = {doc_id: make_text(doc_id) for doc_id in range(200)} | {
    COPY: make_text(1),
    SHOUTED_COPY: make_text(2).upper(),
    LEAKY: f"token={SECRET} {make_text(LEAKY)}",
    BLANK: None,
}


def write_labelled_corpus(corpus_dir, is_toxic):
    return samples.write_corpus(
        corpus_dir,
        documents=samples.make_document_rows(
            (doc_id, text, "abc"[doc_id % 3]) for doc_id, text in TEXTS.items()
        ),
        labels=[(doc_id, 1, int(is_toxic(doc_id))) for doc_id in range(200)],
        pages=[(1, "u", "<nav>Home</nav><p>é &amp; 😀</p><p>b</p>"), (2, None, None)],
        embeddings=[(20, [1.0, 0.5]), (21, [0.5, -0.01]), (22, None)],
    )


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    return write_labelled_corpus(
        tmp_path_factory.mktemp("corpus"), TOXIC_IDS.__contains__
    )


@pytest.fixture(scope="module")
def packed(spark, corpus):
    return sorted(corpus_pipeline.run(spark, corpus).collect())


def stage_results(spark, docs, corpus):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(
            stage(spark, samples.with_conflicting_columns(docs), corpus), name
        )
        assert name == "packing" or tuple(docs.columns) == DOCUMENT_COLUMNS
        results[name] = docs.collect()
    return results


def checksum(token_ids):
    return zlib.crc32(np.array(token_ids, "<u4").tobytes())


def test_each_stage_transforms_previous_stage_output(spark, corpus, packed):
    results = stage_results(spark, read_corpus(spark, corpus, "documents"), corpus)
    ids_by_stage = {
        name: sorted(row.doc_id for row in rows) for name, rows in results.items()
    }
    assert ids_by_stage["toxicity"] == sorted(set(TEXTS) - TOXIC_IDS)
    assert ids_by_stage["near_duplicates"] == sorted(
        set(TEXTS) - TOXIC_IDS - {COPY, SHOUTED_COPY}
    )
    assert ids_by_stage["secrets"] == ids_by_stage["near_duplicates"]

    redacted_text = TEXTS[LEAKY].replace(SECRET, "<REDACTED>")
    changed_rows = [row for row in results["secrets"] if row.text != TEXTS[row.doc_id]]
    assert [(row.text, row.n_chars) for row in changed_rows] == [
        (redacted_text, len(redacted_text))
    ]

    word_counts = {
        name: sum(len((row.text or "").split()) for row in results[name])
        for name in ("secrets", "mixing")
    }
    assert word_counts["mixing"] == pytest.approx(
        1.5 * word_counts["secrets"], rel=0.01
    )
    assert set(results["mixing"]) <= set(results["secrets"])
    assert max(Counter(ids_by_stage["mixing"]).values()) == 2

    vocabulary = Vocabulary.load(recipe.PACKING_VOCABULARY)
    assert sorted(
        (row.doc_id, samples.unpack_token_ids(row.ids)) for row in results["packing"]
    ) == sorted(
        (row.doc_id, samples.reference_token_ids(vocabulary, row.text))
        for row in results["mixing"]
    )
    assert packed == sorted(results["packing"])


def test_interrupted_job_resumes_without_rerunning_completed_stages(
    spark, corpus, packed, tmp_path
):
    with stop_before_writing("mixing"):
        corpus_pipeline.main([corpus, str(tmp_path)])
    corpus_pipeline.main([corpus, str(tmp_path)])
    written_stages = [version_dir.parent.name for version_dir in tmp_path.glob("*/v*")]
    assert sorted(written_stages) == sorted(name for name, _ in corpus_pipeline.STAGES)
    assert sorted(Table(spark, f"{tmp_path}/packing").read().collect()) == packed


def test_resume_rejects_changed_inputs_or_stages(spark, corpus, tmp_path, output):
    stages = [("all", lambda spark, docs, corpus: docs)]
    assert run_stages(spark, stages, corpus, output).count() == len(TEXTS)
    for changed_args in [
        (stages, samples.write_corpus(tmp_path)),
        (corpus_pipeline.STAGES, corpus),
    ]:
        with pytest.raises(ValueError, match="other inputs or stages"):
            run_stages(spark, *changed_args, output)


def test_all_stages_handle_edge_case_rows(spark, corpus):
    rows = samples.make_edge_case_rows()
    results = stage_results(spark, samples.documents(spark, rows), corpus)
    distinct_texts = {(text or "").strip() for _, text, _ in rows}
    assert len(results["toxicity"]) == len(rows)
    assert (
        len(results["near_duplicates"])
        == len(results["secrets"])
        == len(distinct_texts)
    )
    assert (
        sum(row.piece == 0 for row in results["packing"]) == len(results["mixing"]) > 0
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, samples.write_corpus(tmp_path)).collect() == []


def test_held_out_labels_do_not_leak_into_training(spark, corpus, tmp_path):
    flipped_label_corpus = write_labelled_corpus(
        tmp_path,
        lambda doc_id: (doc_id in TOXIC_IDS) != (zlib.crc32(b"%d" % doc_id) % 3 == 1),
    )
    scores = collect_sorted(queries.toxicity_scores(spark, corpus))
    assert {doc_id for doc_id, _, _, predicted, _ in scores if predicted} == TOXIC_IDS
    assert (
        collect_sorted(queries.toxicity_scores(spark, flipped_label_corpus)) == scores
    )


def test_queries_return_token_id_checksums(spark, corpus):
    for query, file_name in [
        (queries.token_files, recipe.STORAGE_VOCABULARY),
        (queries.packed_pieces, recipe.PACKING_VOCABULARY),
    ]:
        vocabulary = Vocabulary.load(file_name)
        expected = [
            (doc_id, checksum(samples.reference_token_ids(vocabulary, text)))
            for doc_id, text in TEXTS.items()
        ]
        assert collect_sorted(query(spark, corpus), "doc_id", "ids_crc32") == expected


def test_queries_return_expected_spans_fingerprints_texts_and_neighbors(spark, corpus):
    expected_spans = "assign:0:24,hex:6:24"
    assert collect_sorted(
        queries.secret_spans(spark, corpus).filter(f"doc_id >= {LEAKY}")
    ) == [
        (
            LEAKY,
            1,
            0,
            1,
            hashlib.sha256(expected_spans.encode()).hexdigest(),
            expected_spans,
        ),
        (BLANK, 0, 0, 0, hashlib.sha256().hexdigest(), ""),
    ]
    assert collect_sorted(queries.simhash_groups(spark, corpus))[-1] == (
        BLANK,
        "0" * 16,
        BLANK,
    )
    assert collect_sorted(queries.page_texts(spark, corpus)) == [
        (1, "u", "é & 😀 b", 7),
        (2, None, "", 0),
    ]
    assert collect_sorted(queries.nearest_vectors(spark, corpus)) == [
        (20, 1, 21, 64 * 32 - 32)
    ]
