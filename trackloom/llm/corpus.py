"""Corpus table schemas and readers, and the document conventions shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, make_valid_utf8, struct, xxhash64

from trackloom.operators.spread import ensure_parallelism
from trackloom.sources.folder import get_table_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

CORPUS_SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "embeddings": "vec_id BIGINT, embedding ARRAY<DOUBLE>",
}


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from a corpus folder using its declared schema."""
    return spark.read.schema(CORPUS_SCHEMAS[name]).parquet(
        get_table_path(data_dir, name)
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table with enough partitions to use all cores."""
    return ensure_parallelism(read_corpus(spark, data_dir, "documents"))


def sanitize_text(column: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def document_key() -> Column:
    """Build the key used to join a narrow plan back to its document texts.

    Unlike ``doc_id`` alone, the key is null-safe and distinguishes texts that share an id.
    """
    # Match the stored key's type, or the join would add a cast and an extra shuffle.
    return struct("doc_id", xxhash64("text")).cast(
        "struct<doc_id: bigint, text_hash: bigint>"
    )
