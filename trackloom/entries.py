"""Filters and aggregations on playlist entries, shared across reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

# Columns shown in track listings. A renamed track appears once per name.
TRACK_LISTING_COLUMNS = ("id", "name", "artist")


def filter_by_playlists(entries: DataFrame, *playlists: str) -> DataFrame:
    """Filter entries to the given playlists."""
    return entries.filter(col("playlist_source").isin(*playlists))


def distinct_track_ids(entries: DataFrame) -> DataFrame:
    """Return the distinct track ``id`` values."""
    return entries.select("id").distinct()


def entry_weight(entries: DataFrame) -> Column:
    """Return the entry count of each row: its ``weight`` if pre-aggregated, otherwise 1."""
    return col("weight") if "weight" in entries.columns else lit(1).cast("long")


def aggregate_weights(entries: DataFrame, *keys: str) -> DataFrame:
    """Sum ``weight`` by the given keys. Identical entries are valid repeats and all count."""
    return entries.groupBy(*keys).agg(F.sum(entry_weight(entries)).alias("weight"))


def count_entries_in(playlist: str) -> Column:
    """Return an aggregate expression that counts a group's entries in the given playlist."""
    return count_if(col("playlist_source") == playlist)


def entry_counts() -> list[Column]:
    """Return aggregate expressions for the ``entries`` and ``unique_tracks`` counts."""
    return [count("*").alias("entries"), count_distinct("id").alias("unique_tracks")]


def date_span() -> list[Column]:
    """Return aggregate expressions for the ``first_added`` and ``last_added`` timestamps."""
    return [
        F.min("added_at").alias("first_added"),
        F.max("added_at").alias("last_added"),
    ]
