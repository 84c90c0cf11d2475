"""Read and write a tokenized corpus as a directory of compressed ``token_shard`` files.

Read in file name order, the shards contain the documents in ascending ``doc_id`` order. The
``manifest`` table lists the shards and is written last, so a directory without it is incomplete.
"""

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, xxhash64

from trackloom.llm.batches import to_binary_array, batch_segments
from trackloom.llm.corpus import sanitize_text
from trackloom.llm.token_shard import ShardReader, ShardWriter
from trackloom.llm.tokenizing import EncodeFn, Vocabulary
from trackloom.operators.numbering import with_running_total
from trackloom.operators.spread import spread_by
from trackloom.sources import files
from trackloom.sources.scratch import materialize

_SHARDS_SCHEMA = "file STRING, n_documents BIGINT, n_tokens BIGINT, n_bytes BIGINT"
_DOCUMENTS_SCHEMA = "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY"
_TOKENS_PER_READ = 1 << 20


def write_token_files(
    docs: DataFrame,
    location: str,
    vocabulary: Vocabulary,
    *,
    percentile: float = 90,
    tokens_per_file: int = 1 << 27,
) -> DataFrame:
    """Tokenize ``text``, write shards to a new directory at ``location`` and return the manifest.

    The manifest lists each ``file`` with its ``n_documents``, ``n_tokens``, ``n_bytes`` and
    ``start`` (its global token offset). ``percentile`` is the percentage of each block's values
    that must fit in the packed bit width.

    Every row is written without truncation, including duplicates. A null or empty text produces
    only the end-of-document token. Rows with the same ``doc_id`` are ordered by text hash, and null
    ids sort last. Other columns are ignored. Empty input gives an empty manifest.
    """
    if not 0 <= percentile <= 100:
        raise ValueError("percentile must lie between 0 and 100")
    folder = files.create_folder(docs.sparkSession, location)
    texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    encode = vocabulary.for_tasks(docs.sparkSession)
    write_partition = partial(
        _write_partition, folder, encode, percentile, tokens_per_file
    )
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    shards = materialize(
        sorted_texts.mapInArrow(write_partition, _SHARDS_SCHEMA), "token-shards"
    )
    with_totals = with_running_total(shards, [], [col("file")], col("n_tokens"))
    start = col("running_total") - col("n_tokens")
    with_totals.select(*shards.columns, start.alias("start")).write.parquet(
        f"{location}/manifest"
    )
    return read_token_manifest(docs.sparkSession, location)


def read_token_manifest(spark: SparkSession, location: str) -> DataFrame:
    """Read the manifest written by ``write_token_files``."""
    return spark.read.schema(f"{_SHARDS_SCHEMA}, start BIGINT").parquet(
        f"{location}/manifest"
    )


def read_token_files(spark: SparkSession, location: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of little-endian uint32 values, including the end-of-document token.
    """
    shards = spread_by(
        read_token_manifest(spark, location).select("file", "start"), "file"
    )
    return shards.mapInArrow(
        partial(_read_shards, files.to_uri(spark, location)), _DOCUMENTS_SCHEMA
    )


def _write_partition(
    folder: str,
    encode: EncodeFn,
    percentile: float,
    tokens_per_file: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write a partition as token shards, yielding one metadata row per shard.

    Each shard is written to a temporary path and renamed once complete. Task retries are
    idempotent because they write the same files.
    """
    file_system, path = FileSystem.from_uri(folder)
    encoded = encode(batches)
    for shard_index, first_batch in enumerate(encoded):
        file_name = (
            f"tokens-{TaskContext.get().partitionId():08d}-{shard_index:06d}.pfor"
        )
        temp_path = f"{path}/.{file_name}.{uuid.uuid4().hex}"
        with file_system.open_output_stream(temp_path) as stream:
            writer = ShardWriter(stream, percentile)
            for encoded_batch in chain([first_batch], encoded):
                writer.add(*encoded_batch)
                if writer.n_tokens >= tokens_per_file:
                    break
            writer.finish()
            row = [
                [file_name],
                [writer.n_documents],
                [writer.n_tokens],
                [stream.tell()],
            ]
        file_system.move(temp_path, f"{path}/{file_name}")
        yield pa.record_batch(row, names=["file", "n_documents", "n_tokens", "n_bytes"])


def _read_shards(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, path = FileSystem.from_uri(folder)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with file_system.open_input_file(f"{path}/{entry['file']}") as file:
            reader = ShardReader(file)
            for start, stop in batch_segments(reader.bounds, _TOKENS_PER_READ):
                offsets = reader.bounds[start : stop + 1]
                yield pa.record_batch(
                    {
                        "doc_id": reader.doc_ids[start:stop],
                        "start": entry["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": to_binary_array(
                            reader.read(offsets[0], offsets[-1]), offsets - offsets[0]
                        ),
                    }
                )
