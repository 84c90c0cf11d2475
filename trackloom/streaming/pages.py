"""Streaming ingestion of playlist pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, sequence, struct

from trackloom.defaults import PAGE_SIZE
from trackloom.functions.numbers import floor_div
from trackloom.ingest.pages import (
    to_entries,
    get_current_items,
    page_items,
    get_rejected_records,
)
from trackloom.sources import schemas
from trackloom.sources.readers import stream_raw_records
from trackloom.sources.tables import OutputFolder
from trackloom.streaming.runner import append_idempotent, cached, run_stream

# The inclusive range [start, last] that a page covers within a block of positions.
_PAGE_SPANS_SCHEMA = """
    playlist_id STRING, block BIGINT, stamp STRUCT<fetched_at: TIMESTAMP_NTZ, page_id: BIGINT>,
    start BIGINT, last BIGINT
"""


def stream_load_pages(
    spark: SparkSession,
    pages: str,
    output: str,
    *,
    file_format: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Load unprocessed pages and return the entry table.

    The table is ``<output>/entries``, which any job can read or append to. Incomplete playlists
    are included. Corrupt records, unparseable pages and invalid items go to ``quarantine``.

    ``supplied_positions`` tracks the loaded position ranges, in about one row per page. It is used
    to detect stale items, and existing entries superseded by a newer item, even an invalid one.
    """
    folder = OutputFolder(spark, output)
    entries = folder.table("entries", schemas.STORED_ENTRIES)
    loaded_spans = folder.table("supplied_positions", _PAGE_SPANS_SCHEMA)
    quarantine = folder.table("quarantine")

    def process_batch(batch_df: DataFrame, label: str) -> None:
        with cached(page_items(batch_df)) as items:
            append_idempotent(quarantine, get_rejected_records(items), label)
            spans = _compute_page_spans(items)
            if not entries.has_write(label):
                newer_items = _filter_newer_items(
                    get_current_items(items), spans, loaded_spans.read_or_empty()
                )
                delete_keys = newer_items.filter(col("earlier").isNotNull()).select(
                    col("playlist_id").alias("playlist_source"), "position"
                )
                entries.change(
                    delete_keys, to_entries(newer_items, "fetched_at"), label
                )
            append_idempotent(loaded_spans, spans, label)
        for table in (entries, loaded_spans, quarantine):
            table.compact_if_due()

    stream = stream_raw_records(
        spark, pages, schemas.PAGES, file_format, files_per_batch
    )
    run_stream(stream, process_batch, folder.path("checkpoints/pages"), poll_seconds)
    return entries.read_or_empty().select(
        "playlist_source", "position", *schemas.ITEM_COLUMNS, "fetched_at"
    )


def _compute_page_spans(items: DataFrame) -> DataFrame:
    block = floor_div(col("position"), PAGE_SIZE).alias("block")
    return (
        items.filter(col("position").isNotNull())
        .groupBy("playlist_id", block, struct("fetched_at", "page_id").alias("stamp"))
        .agg(F.min("position").alias("start"), F.max("position").alias("last"))
    )


def _filter_newer_items(
    items: DataFrame, spans: DataFrame, loaded_spans: DataFrame
) -> DataFrame:
    """Keep the items that are newer than the ``earlier`` page at their position, if any."""
    loaded_versions = (
        loaded_spans.join(spans, ["playlist_id", "block"], "left_semi")
        .select(
            "playlist_id", "stamp", explode(sequence("start", "last")).alias("position")
        )
        .groupBy("playlist_id", "position")
        .agg(F.max("stamp").alias("earlier"))
    )
    is_newer = col("earlier").isNull() | (
        struct("fetched_at", "page_id") > col("earlier")
    )
    # Force a sort-merge join: Spark would broadcast the positions based on their pre-explode size.
    return items.join(
        loaded_versions.hint("merge"), ["playlist_id", "position"], "left"
    ).filter(is_newer)
