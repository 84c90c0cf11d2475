"""Queries that run each operator on a full corpus table, reducing large outputs to checksums."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from trackloom.llm import recipe
from trackloom.llm.corpus import read_corpus, read_documents
from trackloom.llm.credentials import is_strong, scan_secrets
from trackloom.llm.main_text import extract_main_text
from trackloom.llm.packing import pack_pieces
from trackloom.llm.quality import score_quality
from trackloom.llm.simhash import find_near_duplicate_groups
from trackloom.llm.token_files import read_token_files, write_token_files
from trackloom.llm.tokenizing import Vocabulary
from trackloom.llm.toxicity import score_toxicity
from trackloom.llm.vector_search import quantize, find_top_inner_products
from trackloom.operators.spread import ensure_parallelism
from trackloom.sources.scratch import make_scratch_path


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files and read back each document's offset, token count and checksum."""
    location = make_scratch_path(spark, "tokens")
    vocabulary = Vocabulary.load(recipe.STORAGE_VOCABULARY)
    write_token_files(read_corpus(spark, data_dir, "documents"), location, vocabulary)
    stored = read_token_files(spark, location)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count in the training mix and the target for its source."""
    return recipe.build_training_mix(read_documents(spark, data_dir)).usage()


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_documents(spark, data_dir),
        shingle_words=recipe.SHINGLE_WORDS,
        radius=recipe.MAX_HAMMING_DISTANCE,
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all secret spans per document, with counts and a digest of the strong matches."""
    return scan_secrets(read_documents(spark, data_dir), whole_matches=True).select(
        "doc_id",
        *(
            _count_spans_of_kind(kind).alias(f"n_{kind}")
            for kind in ("assign", "access", "hex")
        ),
        sha2(_format_spans(F.filter("spans", is_strong)), 256).alias("base_sha256"),
        _format_spans(col("spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and flagged sentences."""
    scored = score_toxicity(
        read_documents(spark, data_dir), recipe.build_toxicity_model(spark, data_dir)
    )
    return scored.select(
        *_prediction_columns(recipe.is_toxicity_holdout(), recipe.TOXICITY_THRESHOLD),
        "sentences",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(ensure_parallelism(read_corpus(spark, data_dir, "pages")))
    texts = pages.select("page_id", "url", array_join("blocks", " ").alias("text"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label."""
    scored = score_quality(
        read_documents(spark, data_dir), recipe.build_quality_model(spark, data_dir)
    )
    return scored.select(
        *_prediction_columns(recipe.is_quality_holdout(), recipe.QUALITY_THRESHOLD)
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's checksum and position in the packed training sequences."""
    pieces = recipe.build_training_pieces(read_documents(spark, data_dir))
    checksums = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return pack_pieces(checksums, recipe.SEQUENCE_LENGTH)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nearest neighbors by inner product, using every twentieth id as a query."""
    vectors = read_corpus(spark, data_dir, "embeddings").select(
        "vec_id", quantize(col("embedding"), recipe.VECTOR_SCALE).alias("vector")
    )
    queries = vectors.filter(col("vec_id") % recipe.QUERY_SAMPLE_INTERVAL == 0)
    return find_top_inner_products(vectors, queries, recipe.NUM_NEIGHBORS)


def _prediction_columns(is_holdout: Column, threshold: float) -> list[Column]:
    predicted = (col("score") >= threshold).cast("int")
    return [
        col("doc_id"),
        is_holdout.alias("held_out"),
        col("score"),
        predicted.alias("predicted"),
    ]


def _count_spans_of_kind(kind: str) -> Column:
    return size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long")


def _format_spans(spans: Column) -> Column:
    formatted = transform(
        spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return array_join(formatted, ",")
