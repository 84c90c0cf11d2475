"""Toxicity and quality classifier tests on held-out texts. All insults and junk are synthetic."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import samples
from tests.support import collect_sorted
from trackloom.llm import quality
from trackloom.llm.subwords import extract_hashed_features
from trackloom.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from trackloom.llm.training_data import draw_stratified_sample, in_fold

JUNK_GENERATORS = [
    lambda words: " | ".join(words),
    lambda words: " ".join(f"{word.upper()}!!" for word in words),
    lambda words: " ".join(word for word in words[::8] for _ in range(8)),
]


def make_insult(seed):
    """Return a toxic sentence. Odd seeds above 500 use a suffix that is unseen in training."""
    rng = random.Random(seed)
    stem = rng.choice(samples.INSULTS)
    suffix = rng.choice(["", "s", "ish"])
    return f"Ha the {stem}{'ery' if seed >= 500 and seed % 2 else suffix} on."


def make_toxic_text(seed):
    return f"{samples.generate_text(seed, 30)}. {make_insult(seed)} {samples.generate_text(-seed, 30)}"


def make_labelled_dfs(spark, examples):
    docs = samples.documents(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(examples)]
    )
    label_rows = [(doc_id, label) for doc_id, (_, label) in enumerate(examples)]
    return docs, spark.createDataFrame(label_rows, "doc_id BIGINT, label INT")


def make_quality_examples(seeds):
    texts = [(seed, samples.generate_text(seed, 40 + seed % 90)) for seed in seeds]
    return [
        (text, 1) if seed % 4 else (JUNK_GENERATORS[seed % 3](text.split()), 0)
        for seed, text in texts
    ]


@pytest.fixture(scope="module")
def toxicity_model(spark):
    examples = [
        (samples.generate_text(i, 70), 0) if i % 5 else (make_toxic_text(i), 1)
        for i in range(400)
    ]
    examples += [
        (None, 1),
        ("", 0),
        (make_toxic_text(1), None),
        (samples.generate_text("mislabelled", 50), 1),
    ]
    docs, labels_df = make_labelled_dfs(spark, examples)
    return train_toxicity(samples.with_conflicting_columns(docs), labels_df)


@pytest.fixture(scope="module")
def quality_model(spark):
    docs, labels_df = make_labelled_dfs(
        spark, [*make_quality_examples(range(300)), (None, 1), (" ", 0), ("a", None)]
    )
    return quality.train_quality(samples.with_conflicting_columns(docs), labels_df)


def test_hashed_feature_overlap_matches_ngram_overlap():
    words = ["walking", "", "talking", "wälk", "a", "walking"]
    features = extract_hashed_features(pa.array(words), (3, 4), 31)
    bucket_sets = [set(features.bucket[features.word == i]) for i in range(len(words))]
    ngram_sets = [
        {
            f" {word} "[start : start + n]
            for n in (3, 4)
            for start in range(len(word) + 3 - n)
        }
        | ({(word,)} if word else set())
        for word in words
    ]
    assert [len(a & b) for a in bucket_sets for b in bucket_sets] == [
        len(a & b) for a in ngram_sets for b in ngram_sets
    ]


def test_stratified_sample_respects_limits_without_truncating_texts(spark):
    examples = [
        (samples.generate_text(i, 10 + 200 * (i % 2)), i % 2) for i in range(200)
    ]
    docs, labels_df = make_labelled_dfs(spark, examples)
    sample = draw_stratified_sample(
        docs.union(docs), labels_df, rows_per_class=30, bytes_per_class=9_000
    )
    sampled_examples = list(
        zip(sample.texts.to_pylist(), sample.labels.tolist(), strict=True)
    )
    assert set(sampled_examples) <= set(examples) and len(set(sampled_examples)) == len(
        sampled_examples
    )
    assert sum(label == 0 for _, label in sampled_examples) == 30
    assert 7_000 < sum(len(text) for text, label in sampled_examples if label) <= 9_000
    assert (
        draw_stratified_sample(docs.repartition(7), labels_df, 30, 9_000).texts
        == sample.texts
    )


def test_folds_are_assigned_by_doc_id_crc32(spark):
    docs = samples.documents(spark, [(doc_id, "") for doc_id in [*range(-5, 20), None]])
    expected = [
        (doc_id,)
        for doc_id in range(-5, 20)
        if zlib.crc32(str(doc_id).encode()) % 3 == 1
    ]
    assert collect_sorted(docs.filter(in_fold(3, 1)), "doc_id") == expected


def test_model_trained_on_document_labels_locates_toxic_sentence(spark, toxicity_model):
    held_out_rows = [
        (doc_id, "é😀 " + make_toxic_text(doc_id)) for doc_id in range(500, 540)
    ]
    for row in score_toxicity(
        samples.documents(spark, held_out_rows), toxicity_model
    ).collect():
        assert row.score >= 0.7
        assert [row.text[s.start : s.end] for s in row.sentences] == [
            make_insult(row.doc_id)
        ]


def test_document_score_is_noisy_or_of_sentence_scores(spark, toxicity_model):
    mild_insult = "On the grumb."
    rows = [(1, mild_insult), (2, f"{mild_insult} {mild_insult}\n{mild_insult}")]
    (_, single_score), (_, repeated_score) = collect_sorted(
        score_toxicity(samples.documents(spark, rows), toxicity_model),
        "doc_id",
        "score",
    )
    assert 0 < single_score < 1 and 1 - repeated_score == pytest.approx(
        (1 - single_score) ** 3
    )


def test_keeps_clean_edge_case_rows_and_detects_toxic_final_sentence(
    spark, toxicity_model
):
    rows = samples.make_edge_case_rows()
    toxic_row = (
        900,
        f"{samples.generate_text('long', 70_000)}. {make_insult(0)}",
        "web",
    )
    docs = samples.with_conflicting_columns(
        samples.documents(spark, [*rows, toxic_row])
    )
    scored_rows = score_toxicity(docs, toxicity_model).collect()
    assert [row.doc_id for row in scored_rows if row.score >= 0.1] == [900]
    assert {(row.score, len(row.sentences)) for row in scored_rows if not row.text} == {
        (0, 0)
    }
    assert collect_sorted(drop_toxic(docs, toxicity_model, 0.7)) == collect_sorted(
        docs.filter("NOT doc_id <=> 900")
    )


def test_quality_model_classifies_held_out_texts(spark, quality_model):
    examples = make_quality_examples(range(1_000, 1_200))
    scores = collect_sorted(
        quality.score_quality(make_labelled_dfs(spark, examples)[0], quality_model),
        "doc_id",
        "score",
    )
    assert [int(score >= 0.3) for _, score in scores] == [
        label for _, label in examples
    ]


def test_quality_score_is_softmax_of_mean_embedding_logits(spark, quality_model):
    docs = samples.with_conflicting_columns(
        samples.documents(spark, samples.make_edge_case_rows())
    )
    scored_rows = quality.score_quality(docs, quality_model).collect()
    assert len(scored_rows) == len(samples.make_edge_case_rows())
    for row in scored_rows:
        ((features, frequencies),) = quality._iter_feature_frequencies(
            pa.array([row.text or ""])
        )
        mean_embedding = frequencies @ quality_model.embeddings[features]
        negative_logit, positive_logit = (
            mean_embedding @ quality_model.output + quality_model.bias
        )
        expected = (
            1 / (1 + np.exp(negative_logit - positive_logit))
            if (row.text or "").strip()
            else 0
        )
        assert row.score == pytest.approx(expected, abs=1e-4)


def test_models_trained_on_empty_data_reject_nothing(spark):
    empty_df, empty_labels_df = make_labelled_dfs(spark, [])
    docs = samples.documents(spark, [(1, make_toxic_text(1))])
    toxicity_classifier = train_toxicity(empty_df, empty_labels_df)
    quality_classifier = quality.train_quality(empty_df, empty_labels_df)
    assert collect_sorted(score_toxicity(docs, toxicity_classifier), "score") == [(0,)]
    assert collect_sorted(quality.score_quality(docs, quality_classifier), "score") == [
        (0.5,)
    ]
    assert score_toxicity(empty_df, toxicity_classifier).collect() == []
    assert quality.score_quality(empty_df, quality_classifier).collect() == []
