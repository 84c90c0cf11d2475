"""Named queries over the landed data in a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from trackloom.ingest import items, manifest, pages, snapshots
from trackloom.sources.folder import read_table


def select_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each manifest playlist with its landed page count and whether it has a snapshot."""
    return manifest.select_sources(
        read_table(spark, data_dir, "manifest_lines"),
        read_table(spark, data_dir, "playlist_pages"),
        read_table(spark, data_dir, "playlist_snapshots"),
    )


def playlist_fetch_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fetch state and next offset of each playlist in the manifest."""
    return pages.playlist_states(
        _read_page_headers(spark, data_dir), _read_manifest(spark, data_dir)
    )


def missing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page requests still needed to complete every playlist in the manifest."""
    return pages.missing_pages(
        _read_page_headers(spark, data_dir), _read_manifest(spark, data_dir)
    )


def snapshot_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each checkpoint file's state and, for unfinished fetches, the resume offset."""
    return snapshots.snapshot_status(read_table(spark, data_dir, "playlist_snapshots"))


def scan_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current entries of all landed playlists, including unlisted or incomplete ones."""
    page_items = pages.page_items(read_table(spark, data_dir, "playlist_pages"))
    return pages.to_entries(pages.get_current_items(page_items))


def scan_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries of all playlists that have a complete checkpoint file."""
    snapshot_items = snapshots.snapshot_items(
        read_table(spark, data_dir, "playlist_snapshots")
    )
    is_complete = (col("state") == "complete") & col("playlist_id").isNotNull()
    return pages.to_entries(snapshot_items.filter(is_complete))


def flatten_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid raw items as flat entries."""
    return items.raw_item_entries(read_table(spark, data_dir, "raw_playlist_items"))


def _read_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return manifest.parse_manifest(read_table(spark, data_dir, "manifest_lines"))


def _read_page_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.materialize_headers(read_table(spark, data_dir, "playlist_pages"))
