"""Jobs that load the playlists in a manifest into a new entry table."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from trackloom.concurrency import run_concurrently
from trackloom.functions.dates import timestamp_literal
from trackloom.ingest.manifest import parse_manifest, prefilter_by_manifest
from trackloom.ingest.pages import (
    load_report,
    page_headers,
    page_items,
    playlist_states,
    get_rejected_records,
    complete_playlist_entries,
)
from trackloom.ingest.resume import resumed_entries, resumed_states
from trackloom.ingest.snapshots import (
    snapshot_headers,
    snapshot_items,
    snapshot_playlist_id,
)
from trackloom.library.summary import load_totals
from trackloom.sources import schemas
from trackloom.sources.formats import JSON_LINES
from trackloom.sources.readers import (
    read_manifest,
    read_pages,
    read_records,
    read_snapshots,
)
from trackloom.sources.scratch import materialize
from trackloom.sources.tables import OutputFolder, Table, create_empty_df


class LoadResult(NamedTuple):
    """The tables written by ``load_playlists``."""

    entries: DataFrame
    playlist_states: DataFrame
    quarantine: DataFrame
    report: DataFrame
    summary: DataFrame


class ResumedLoadResult(NamedTuple):
    """The tables written by ``resume_playlist_load``."""

    entries: DataFrame
    playlist_states: DataFrame
    unusable_snapshots: DataFrame
    quarantine: DataFrame


def load_playlists(
    spark: SparkSession,
    manifest: str,
    pages: str,
    output: str,
    *,
    playlists: str | None = None,
    fetched_at: datetime | None = None,
) -> LoadResult:
    """Load every playlist in the manifest from its raw pages, keeping duplicate tracks.

    Playlists with missing pages are skipped without failing the load. ``playlist_states`` records
    each playlist's status, and ``report`` lists its counts with its name from ``playlists``.
    Corrupt lines, unreadable pages and invalid items go to ``quarantine``. Entries from a previous
    run stay in place until the new ones are fully written.
    """
    folder = OutputFolder(spark, output)
    manifest_lines = read_manifest(spark, manifest)
    manifest_df = parse_manifest(manifest_lines)
    items = _parse_listed_pages(spark, pages, manifest_lines)

    states = folder.table("playlist_states").replace(
        playlist_states(page_headers(items), manifest_df)
    )
    new_entries = complete_playlist_entries(items, states).withColumn(
        "fetched_at", timestamp_literal(fetched_at)
    )
    entries, quarantine = run_concurrently(
        spark,
        lambda: folder.table("entries").replace(new_entries),
        lambda: folder.table("quarantine").replace(_get_rejected_items(states, items)),
    )
    if playlists:
        playlists_df = read_records(spark, playlists, schemas.PLAYLISTS)
    else:
        playlists_df = create_empty_df(spark, schemas.PLAYLISTS)
    report = folder.table("report").replace(load_report(states, entries, playlists_df))
    summary = folder.export("summary", JSON_LINES).replace(
        load_totals(report.filter("entries > 0"))
    )
    return LoadResult(entries, states, quarantine, report, summary)


def resume_playlist_load(
    spark: SparkSession,
    manifest: str,
    snapshots: str,
    pages: str,
    output: str,
    *,
    fetched_at: datetime | None = None,
) -> ResumedLoadResult:
    """Resume an interrupted load from its checkpoint files and the pages fetched since.

    ``playlist_states`` records whether each playlist in the manifest is complete and the next
    offset to fetch. Only complete playlists produce entries. A rerun overwrites the tables.
    """
    folder = OutputFolder(spark, output)
    manifest_lines = read_manifest(spark, manifest)
    manifest_df = parse_manifest(manifest_lines)
    snapshots_df = read_snapshots(spark, snapshots).select("*", snapshot_playlist_id())
    snapshot_items_df, page_items_df = run_concurrently(
        spark,
        lambda: materialize(
            snapshot_items(prefilter_by_manifest(snapshots_df, manifest_lines)),
            "snapshot-items",
        ),
        lambda: _parse_listed_pages(spark, pages, manifest_lines),
    )

    headers = snapshot_headers(snapshot_items_df)
    states = folder.table("playlist_states").replace(
        resumed_states(manifest_df, headers, page_headers(page_items_df))
    )
    new_entries = resumed_entries(snapshot_items_df, page_items_df, states).withColumn(
        "fetched_at", timestamp_literal(fetched_at)
    )
    unusable = headers.filter(col("state") == "unreadable").join(
        states, "playlist_id", "semi"
    )
    entries, unusable, quarantine = run_concurrently(
        spark,
        lambda: folder.table("entries").replace(new_entries),
        lambda: folder.table("unusable_snapshots").replace(
            unusable.select("playlist_id", "file_name")
        ),
        lambda: folder.table("quarantine").replace(
            _get_rejected_items(states, page_items_df)
        ),
    )
    return ResumedLoadResult(entries, states, unusable, quarantine)


def quarantine_items(spark: SparkSession, pages: str, output: str) -> DataFrame:
    """Validate all raw pages and quarantine unreadable pages and invalid items with a reason."""
    return Table(spark, output).replace(
        get_rejected_records(page_items(read_pages(spark, pages)))
    )


def _parse_listed_pages(
    spark: SparkSession, location: str, manifest_lines: DataFrame
) -> DataFrame:
    pages = prefilter_by_manifest(read_pages(spark, location), manifest_lines)
    return materialize(page_items(pages), "page-items")


def _get_rejected_items(states: DataFrame, items: DataFrame) -> DataFrame:
    """Return rejected records that belong to a manifest playlist or have no playlist ID.

    Both join inputs are materialized, so adaptive query execution can split the skewed partition
    of a playlist with many rejected records.
    """
    rejected = get_rejected_records(items)
    matched = rejected.join(states, "playlist_id", "left_semi").select(rejected.columns)
    return matched.union(rejected.filter(col("playlist_id").isNull()))
