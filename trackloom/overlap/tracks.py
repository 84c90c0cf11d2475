"""Overlap metrics based on the number of playlists each track appears in."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    format_string,
    when,
)

from trackloom.entries import TRACK_LISTING_COLUMNS
from trackloom.functions.links import track_url
from trackloom.functions.ordering import ascending
from trackloom.operators.numbering import with_ordinal


def track_reach(entries: DataFrame) -> DataFrame:
    """Compute the entry count (``weight``) and ``playlist_count`` per id, name and artist."""
    return entries.groupBy(*TRACK_LISTING_COLUMNS).agg(
        count("*").alias("weight"),
        count_distinct("playlist_source").alias("playlist_count"),
    )


def shared_tracks(track_stats: DataFrame) -> DataFrame:
    """Return the tracks from ``track_reach`` found in multiple playlists, numbered by name."""
    shared = track_stats.filter("playlist_count > 1").select(*TRACK_LISTING_COLUMNS)
    return with_ordinal(shared, ascending("name", "id", "artist")).withColumn(
        "url", track_url()
    )


def overlap_degree(track_stats: DataFrame, entries: DataFrame) -> DataFrame:
    """Count the tracks from ``track_reach`` by the number of playlists they appear in.

    The result is empty if there is only one playlist.
    """
    total_playlists = entries.agg(count_distinct("playlist_source")).scalar()
    playlist_count = col("playlist_count")
    description = (
        when(playlist_count == 1, "Only in one playlist")
        .when(playlist_count == total_playlists, "In ALL playlists")
        .otherwise(format_string("In %d playlists", playlist_count))
    )
    return (
        track_stats.groupBy(playlist_count)
        .agg(count("*").alias("track_count"))
        .filter(total_playlists > 1)
        .withColumn("description", description)
        .orderBy(playlist_count)
    )


def overlap_classes(entries: DataFrame, main_playlist: str) -> DataFrame:
    """Count track ids only in the main playlist, only in one other, and in multiple playlists."""
    min_playlist = col("first")
    max_playlist = col("last")
    return (
        entries.groupBy("id")
        .agg(
            F.min("playlist_source").alias("first"),
            F.max("playlist_source").alias("last"),
        )
        .agg(
            count_if(
                (min_playlist == max_playlist) & (min_playlist == main_playlist)
            ).alias("only_p1"),
            count_if(
                (min_playlist == max_playlist) & (min_playlist != main_playlist)
            ).alias("only_p2"),
            count_if(min_playlist != max_playlist).alias("in_both"),
        )
    )
