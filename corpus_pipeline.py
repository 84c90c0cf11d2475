"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory. All stages
except the last return the ``documents`` schema. Each stage drops extra columns and inherits its
operator's handling of nulls, empty and long texts, duplicate rows and empty tables.

Usage: ``spark-submit corpus_pipeline.py CORPUS OUTPUT``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from trackloom.llm import recipe
from trackloom.llm.corpus import DOCUMENT_COLUMNS, read_documents
from trackloom.llm.credentials import redact_secrets
from trackloom.llm.packing import pack_pieces
from trackloom.llm.simhash import drop_near_duplicates
from trackloom.llm.stages import run_stages
from trackloom.llm.toxicity import drop_toxic
from trackloom.session import create_session_builder
from trackloom.sources.scratch import RollingTable


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the corpus labels. Keep null and empty texts."""
    model = recipe.build_toxicity_model(spark, sf_dir)
    return drop_toxic(docs.select(*DOCUMENT_COLUMNS), model, recipe.TOXICITY_THRESHOLD)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID document per near-duplicate group. Texts without words form one group."""
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS),
        shingle_words=recipe.SHINGLE_WORDS,
        radius=recipe.MAX_HAMMING_DISTANCE,
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` (null for null text). No rows are dropped."""
    redacted_df = redact_secrets(docs.select(*DOCUMENT_COLUMNS))
    return redacted_df.withColumn("n_chars", length("text").cast("long"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents to the mix weights. Each keeps its ID and appears at most twice."""
    return recipe.build_training_mix(docs.select(*DOCUMENT_COLUMNS)).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece with its token ``ids``, ``sequence_id`` and ``offset``."""
    return pack_pieces(recipe.build_training_pieces(docs), recipe.SEQUENCE_LENGTH)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents, keeping only the latest stage output in storage."""
    docs = read_documents(spark, sf_dir)
    stage_table = RollingTable("stage")
    for _, stage in STAGES:
        docs = stage_table.replace(stage(spark, docs, sf_dir))
    return docs


def main(arguments: list[str] | None = None) -> None:
    """Write each stage's result to the output directory. Rerun to resume an interrupted job."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "corpus", help="the folder with the tables of documents and labels"
    )
    parser.add_argument("output", help="the folder that gets one table per stage")
    args = parser.parse_args(arguments)
    spark = create_session_builder("corpus-pipeline").getOrCreate()
    run_stages(spark, STAGES, args.corpus, args.output)


if __name__ == "__main__":
    main()
