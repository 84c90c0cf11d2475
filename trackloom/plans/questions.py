"""Read-only jobs for ad hoc queries on stored tables."""

from pyspark.sql import DataFrame, SparkSession

from trackloom.explore import adhoc, raw_items, search
from trackloom.functions.ordering import descending_sort_keys
from trackloom.sources import schemas
from trackloom.sources.readers import read_entries, read_features, read_records
from trackloom.sources.tables import create_empty_df
from trackloom.weights.favorites import track_weights


def run_sql(
    spark: SparkSession, entries: str, query: str, *, features: str | None = None
) -> DataFrame:
    """Run a SQL query, DESCRIBE or EXPLAIN against the tracks and audio_features tables."""
    return adhoc.run_sql(
        read_entries(spark, entries), _read_features_or_empty(spark, features), query
    )


def describe_tables(
    spark: SparkSession, entries: str, *, features: str | None = None
) -> DataFrame:
    """List the columns, types and nulls of the tracks and audio_features tables."""
    return adhoc.describe_tables(
        read_entries(spark, entries), _read_features_or_empty(spark, features)
    )


def search_library(
    spark: SparkSession, entries: str, term: str, *, limit: int = 50
) -> DataFrame:
    """Find the tracks whose title or artist contains a term, ignoring case."""
    return search.search_tracks(read_entries(spark, entries), term, limit)


def look_up_entries(
    spark: SparkSession,
    entries: str,
    *,
    ids: list[str] | None = None,
    popularity_above: int | None = None,
) -> DataFrame:
    """Return the entries with the given track IDs, or those above a popularity threshold."""
    entries_df = read_entries(spark, entries)
    return search.lookup_tracks(entries_df, ids=ids, popularity_above=popularity_above)


def list_weights(
    spark: SparkSession, entries: str, *, playlist: str | None = None
) -> DataFrame:
    """List the tracks in one or all playlists by descending weight (occurrence count)."""
    weights = track_weights(read_entries(spark, entries), playlist)
    return weights.orderBy(
        *descending_sort_keys("weight", "name", "id", "artist", "album")
    )


def read_item_paths(
    spark: SparkSession,
    archive: str,
    *,
    texts: list[str] | None = None,
    documents: list[str] | None = None,
) -> DataFrame:
    """Extract JSON paths from the raw item archive, each as text or as a sub-document."""
    fields = {path: raw_items.JsonField(path) for path in texts or ()}
    fields |= {
        path: raw_items.JsonField(path, as_document=True) for path in documents or ()
    }
    return raw_items.json_project(
        read_records(spark, archive, schemas.RAW_ITEMS), fields
    )


def _read_features_or_empty(spark: SparkSession, location: str | None) -> DataFrame:
    return (
        read_features(spark, location)
        if location
        else create_empty_df(spark, schemas.FEATURES)
    )
