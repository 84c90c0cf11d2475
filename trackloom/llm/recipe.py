"""Configuration shared by the named queries and the corpus pipeline."""

from collections.abc import Sequence
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from trackloom.llm.corpus import read_corpus
from trackloom.llm.mixing import Mix, mix_sources
from trackloom.llm.packing import split_into_pieces
from trackloom.llm.quality import QualityModel, train_quality
from trackloom.llm.tokenizing import Vocabulary
from trackloom.llm.toxicity import ToxicityModel, train_toxicity
from trackloom.llm.training_data import in_fold

TOXICITY_THRESHOLD = 0.7
QUALITY_THRESHOLD = 0.3

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2

SOURCE_WEIGHTS = (3, 1, 2)
MIX_VOLUME = 1.5
MAX_EPOCHS = 2

STORAGE_VOCABULARY = "byte_bpe_50k.json"
PACKING_VOCABULARY = "word_bpe_49k.json"
SEQUENCE_LENGTH = 2_048

VECTOR_SCALE = 64
QUERY_SAMPLE_INTERVAL = 20
NUM_NEIGHBORS = 20


def is_toxicity_holdout() -> Column:
    """Return a predicate for the third of documents held out for toxicity evaluation."""
    return in_fold(3, 1)


def is_quality_holdout() -> Column:
    """Return a predicate for the fifth of documents held out for quality evaluation."""
    return in_fold(5, 0)


def build_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the corpus's labeled documents, excluding the holdout set."""
    labels = _read_training_labels(spark, data_dir, "toxic", is_toxicity_holdout())
    return train_toxicity(read_corpus(spark, data_dir, "documents"), labels)


def build_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train a quality model on the corpus's labeled documents, excluding the holdout set."""
    labels = _read_training_labels(spark, data_dir, "quality", is_quality_holdout())
    return train_quality(read_corpus(spark, data_dir, "documents"), labels)


def build_training_mix(docs: DataFrame) -> Mix:
    """Build the training mix, assigning ``SOURCE_WEIGHTS`` to the ordered sources round-robin."""
    return mix_sources(
        docs, _cycle_source_weights, volume=MIX_VOLUME, max_epochs=MAX_EPOCHS
    )


def build_training_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents and split any that exceed the sequence length."""
    return split_into_pieces(docs, Vocabulary.load(PACKING_VOCABULARY), SEQUENCE_LENGTH)


def _cycle_source_weights(sources: Sequence[str | None]) -> list[int]:
    return list(islice(cycle(SOURCE_WEIGHTS), len(sources)))


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_column: str, is_holdout: Column
) -> DataFrame:
    labels = read_corpus(spark, data_dir, "labels").filter(~is_holdout)
    return labels.select("doc_id", col(label_column).alias("label"))
