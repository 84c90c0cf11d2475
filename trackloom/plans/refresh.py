"""Jobs that append to, refresh or rebuild an entry table."""

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from trackloom.concurrency import run_concurrently
from trackloom.functions.dates import timestamp_literal
from trackloom.ingest.double_loads import LOAD_KEYS, find_duplicate_loads
from trackloom.ingest.items import raw_item_entries, typed_raw_items
from trackloom.ingest.pages import (
    page_headers,
    page_items,
    playlist_states,
    get_rejected_records,
    complete_playlist_entries,
)
from trackloom.ingest.refresh import append_report, replacement_report
from trackloom.operators.skew import salted_join
from trackloom.sources import files, schemas
from trackloom.sources.readers import (
    get_corrupt_records,
    read_entries,
    read_raw_records,
    read_pages,
)
from trackloom.sources.scratch import materialize
from trackloom.sources.tables import OutputFolder, Table

log = logging.getLogger(__name__)


class ReloadResult(NamedTuple):
    """The tables written by ``reload_playlists``."""

    entries: DataFrame
    changes: DataFrame
    skipped_playlists: DataFrame
    quarantine: DataFrame


class RepairResult(NamedTuple):
    """The tables written by ``remove_double_loads``."""

    loads: DataFrame
    entries: DataFrame
    removed_entries: DataFrame


def import_entries(spark: SparkSession, source: str, entry_table: str) -> DataFrame:
    """Initialize a writable entry table from existing Parquet files.

    The files are referenced rather than copied, so they must not be moved or deleted.
    """
    entries = read_entries(spark, source)
    Table(spark, entry_table).start_from(source)
    return entries


def append_entries(
    spark: SparkSession,
    raw_items: str,
    entry_table: str,
    *,
    fetched_at: datetime | None = None,
) -> DataFrame:
    """Append an entry for every valid raw item and return counts per playlist.

    Entries are not deduplicated. The table is created if it is missing, unless no item is valid.
    Corrupt records are skipped with a warning.
    """
    table = Table(spark, entry_table, schemas.ENTRIES)
    existing_entries = table.read_or_empty()
    raw_records = read_raw_records(spark, raw_items, schemas.RAW_ITEMS)
    if corrupt_record := get_corrupt_records(raw_records).first():
        log.warning("Skipping damaged lines, such as one in %s", corrupt_record.file)
    new_entries = raw_item_entries(raw_records)
    if not new_entries.isEmpty():
        new_entries = table.append(
            new_entries.withColumn("fetched_at", timestamp_literal(fetched_at))
        )
    return append_report(existing_entries, new_entries)


def reload_playlists(
    spark: SparkSession,
    entries: str,
    pages: str,
    output: str,
    *,
    fetched_at: datetime | None = None,
) -> ReloadResult:
    """Replace fully refetched playlists and leave all others unchanged.

    Only the new entries and their playlist ids are written. Both are committed atomically, so
    readers never see a partially replaced playlist. ``<output>/entries`` references the files of
    ``entries`` for the remaining rows. To refresh in place, pass that location as ``entries``.
    """
    folder = OutputFolder(spark, output)
    existing_entries = read_entries(spark, entries)
    items = materialize(page_items(read_pages(spark, pages)), "page-items")
    states = materialize(playlist_states(page_headers(items)), "playlist-states")
    new_entries = complete_playlist_entries(items, states).withColumn(
        "fetched_at", timestamp_literal(fetched_at)
    )

    is_complete = col("state") == "whole"
    complete_playlists = states.filter(is_complete).select(
        col("playlist_id").alias("playlist_source")
    )
    table = _get_table_for_update(folder, entries)
    new_entries = table.change(complete_playlists, new_entries)
    reports = run_concurrently(
        spark,
        lambda: folder.table("changes").replace(
            replacement_report(existing_entries, new_entries, complete_playlists)
        ),
        lambda: folder.table("skipped_playlists").replace(states.filter(~is_complete)),
        lambda: folder.table("quarantine").replace(get_rejected_records(items)),
    )
    return ReloadResult(table.read(), *reports)


def remove_double_loads(spark: SparkSession, entries: str, output: str) -> RepairResult:
    """Remove playlist loads that duplicate an earlier load.

    The removed rows are backed up first. The repaired table ``<output>/entries`` references the
    files of ``entries``. To repair in place, pass that location as ``entries``.
    """
    folder = OutputFolder(spark, output)
    existing_entries = read_entries(spark, entries)
    loads = folder.table("loads").replace(find_duplicate_loads(existing_entries))
    duplicate_keys = loads.filter(col("copy_of").isNotNull()).select(LOAD_KEYS)
    removed = salted_join(
        existing_entries, duplicate_keys, LOAD_KEYS, "left_semi"
    ).select(existing_entries.columns)
    removed = folder.table("removed_entries").replace(removed)
    table = _get_table_for_update(folder, entries)
    table.change(duplicate_keys, existing_entries.limit(0))
    return RepairResult(loads, table.read(), removed)


def materialize_raw_items(
    spark: SparkSession, raw_items: str, output: str
) -> DataFrame:
    """Rebuild the typed table of all archived items, preserving each row's original JSON.

    No records are dropped: a corrupt line produces a row with only ``raw_json`` set to its text.
    """
    archive = read_raw_records(spark, raw_items, schemas.RAW_ITEMS)
    archive = archive.withColumn("raw_json", coalesce("raw_json", "damaged_text"))
    return Table(spark, output).replace(typed_raw_items(archive))


def _get_table_for_update(folder: OutputFolder, entries: str) -> Table:
    table = folder.table("entries", schemas.ENTRIES)
    if files.qualify_path(folder.spark, entries) != files.qualify_path(
        folder.spark, table.location
    ):
        table.start_from(entries)
    return table
