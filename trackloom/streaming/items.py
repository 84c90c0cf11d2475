"""Streaming ingestion of archived items into an entry table, exactly once per input file."""

from pyspark.sql import DataFrame, SparkSession

from trackloom.functions.dates import timestamp_literal
from trackloom.ingest.items import flatten_raw_items, raw_item_rejects, valid_entries
from trackloom.sources import schemas
from trackloom.sources.readers import stream_raw_records
from trackloom.sources.tables import OutputFolder
from trackloom.streaming.runner import append_idempotent, cached, run_stream


def append_new_items(
    spark: SparkSession,
    raw_items: str,
    output: str,
    *,
    file_format: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Append the raw items from unprocessed files and return the entry table.

    The table is ``<output>/entries``. Nothing is deduplicated, and existing entries are not
    rewritten. Corrupt records and invalid items go to ``rejected_items``.
    """
    folder = OutputFolder(spark, output)
    entries = folder.table("entries", schemas.ENTRIES)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        with cached(flatten_raw_items(batch_df)) as items:
            append_idempotent(
                folder.table("rejected_items"), raw_item_rejects(items), label
            )
            append_idempotent(
                entries,
                valid_entries(items).withColumn("fetched_at", timestamp_literal()),
                label,
            )

    stream = stream_raw_records(
        spark, raw_items, schemas.RAW_ITEMS, file_format, files_per_batch
    )
    run_stream(stream, process_batch, folder.path("checkpoints/items"), poll_seconds)
    return entries.read_or_empty()
