"""Named queries for exploring a data directory. Optional arguments override the defaults."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from trackloom.explore import adhoc, raw_items, search
from trackloom.explore.raw_items import JsonField
from trackloom.merge.dedup import dedup_tracks
from trackloom.sources.folder import read_table

# Raw item fields that are not in the entries table.
EXTRA_FIELDS = {
    "name": JsonField("$.track.name"),
    "preview_url": JsonField("$.track.preview_url"),
    "added_by": JsonField("$.added_by.id"),
    "linked_from": JsonField("$.track.linked_from.id"),
    "second_artist": JsonField("$.track.artists[1].name"),
    "cover_url": JsonField("$.track.album.images[0].url"),
    "album_images": JsonField("$.track.album.images", as_document=True),
}

OBJECT_PATHS = ("$", "$.track", "$.track.album", "$.track.external_ids")


def adhoc_sql(
    spark: SparkSession, data_dir: str, query: str = adhoc.POPULAR_ARTISTS_SQL
) -> DataFrame:
    """Run SQL over tracks and audio_features. The default query ranks artists by popularity."""
    return adhoc.run_sql(
        read_table(spark, data_dir, "tracks"),
        read_table(spark, data_dir, "audio_features"),
        query,
    )


def describe_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns of tracks and audio_features with their types, row and null counts."""
    return adhoc.describe_tables(
        read_table(spark, data_dir, "tracks"),
        read_table(spark, data_dir, "audio_features"),
    )


def search_tracks(spark: SparkSession, data_dir: str, term: str = "velmo") -> DataFrame:
    """Return the first 50 tracks whose title or artist contains the search term."""
    return search.search_tracks(read_table(spark, data_dir, "tracks"), term)


def lookup_tracks(
    spark: SparkSession, data_dir: str, ids: str | Sequence[str] | None = None
) -> DataFrame:
    """Look up entries by track id, or return those with popularity above 80 if ``ids`` is None."""
    entries = read_table(spark, data_dir, "tracks")
    return search.lookup_tracks(
        entries, ids=ids, popularity_above=80 if ids is None else None
    )


def track_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List deduplicated tracks with their formatted duration, URLs and URI."""
    return search.track_listing(dedup_tracks(read_table(spark, data_dir, "tracks")))


def json_project(
    spark: SparkSession, data_dir: str, fields: Mapping[str, JsonField] = EXTRA_FIELDS
) -> DataFrame:
    """Extract fields from the raw items by JSON path."""
    return raw_items.json_project(
        read_table(spark, data_dir, "raw_playlist_items"), fields
    )


def json_key_sets(
    spark: SparkSession, data_dir: str, paths: Sequence[str] = OBJECT_PATHS
) -> DataFrame:
    """Report which keys the API actually returns at the given JSON paths of the raw items."""
    return raw_items.json_key_sets(
        read_table(spark, data_dir, "raw_playlist_items"), paths
    )


def artist_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per credited artist of each raw item."""
    return raw_items.artist_credits(read_table(spark, data_dir, "raw_playlist_items"))


def album_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each playlist contains full albums or only selected tracks."""
    return raw_items.album_completeness(
        read_table(spark, data_dir, "raw_playlist_items")
    )
