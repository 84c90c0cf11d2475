"""Helpers for running checkpointed streaming queries."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from trackloom.sources.tables import Table

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_CONFIG = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
}

_query_start_lock = threading.Lock()


def run_stream(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, str], object],
    checkpoint_path: str,
    poll_seconds: int | None,
    output_mode: str = "update",
) -> None:
    """Pass each micro-batch to ``process_batch``, with a label that is stable across replays.

    Offsets and state are saved at ``checkpoint_path``, so a restart reads only new files. The query
    ends after processing all available input or, with ``poll_seconds``, runs until it is stopped.
    """

    def process_with_label(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        process_batch(batch_df, f"{query_id}-{batch_id}")

    writer = (
        stream.writeStream.foreachBatch(process_with_label)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint_path)
    )
    if poll_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{poll_seconds} seconds")
    with _use_rocksdb_state_store(stream.sparkSession):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_once(table: Table, key: str, rows: DataFrame, label: str) -> None:
    """Idempotently upsert a micro-batch by key, at a cost proportional to its row count."""
    if table.has_write(label):
        # Spark commits a micro-batch's state only after all its rows have been consumed.
        rows.count()
    else:
        table.upsert(key, rows, label)
    table.compact_if_due()


def append_idempotent(table: Table, rows: DataFrame, label: str) -> None:
    """Append a micro-batch, unless a write with this label has already been committed."""
    if not table.has_write(label):
        table.append(rows, label=label)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a micro-batch across several writes. Partitions an executor loses are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily default to the RocksDB state store, since per-track state outgrows the heap.

    A query copies the config when it starts. Values already set on the session are not overridden.
    """
    with _query_start_lock:
        unset_keys = [
            key for key in _ROCKSDB_STATE_CONFIG if spark.conf.get(key, None) is None
        ]
        try:
            for key in unset_keys:
                spark.conf.set(key, _ROCKSDB_STATE_CONFIG[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
