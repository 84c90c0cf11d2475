"""Weight aggregations by track, artist and album."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from trackloom.entries import (
    TRACK_LISTING_COLUMNS,
    date_span,
    filter_by_playlists,
    aggregate_weights,
)
from trackloom.functions.links import track_url
from trackloom.functions.numbers import rounded_mean
from trackloom.functions.ordering import descending_sort_keys
from trackloom.operators.numbering import with_ordinal
from trackloom.operators.ranking import top_k, top_k_per_key
from trackloom.operators.skew import salted_join


def track_weights(
    entries: DataFrame,
    playlist: str | None = None,
    keys: Sequence[str] = (*TRACK_LISTING_COLUMNS, "album"),
) -> DataFrame:
    """Return each track's entry count and when it was first and last added.

    If ``playlist`` is None or empty, entries are aggregated across all playlists.
    """
    filtered_entries = filter_by_playlists(entries, playlist) if playlist else entries
    return filtered_entries.groupBy(*keys).agg(count("*").alias("weight"), *date_span())


def duplicated_tracks(weights: DataFrame) -> DataFrame:
    """Rank repeated tracks by descending weight, given weights per ``TRACK_LISTING_COLUMNS``."""
    repeated_tracks = weights.filter("weight > 1").select(
        *TRACK_LISTING_COLUMNS, "weight"
    )
    ranked_tracks = with_ordinal(
        repeated_tracks, descending_sort_keys("weight", *TRACK_LISTING_COLUMNS)
    )
    return ranked_tracks.withColumn("url", track_url())


def top_weighted(entries: DataFrame, k: int = 30) -> DataFrame:
    """Return the ``k`` most repeated tracks."""
    repeated_tracks = aggregate_weights(entries, *TRACK_LISTING_COLUMNS).filter(
        "weight > 1"
    )
    top_tracks = top_k(
        repeated_tracks, descending_sort_keys("weight", *TRACK_LISTING_COLUMNS), k
    )
    return top_tracks.withColumn("url", track_url())


def duplicate_entries(entries: DataFrame) -> DataFrame:
    """Return all entries with a duplicated track id, along with that id's entry count."""
    track_entries = entries.select("id", "name", col("artist").alias("primary_artist"))
    duplicate_counts = (
        aggregate_weights(entries, "id")
        .filter("weight > 1")
        .toDF("id", "duplicate_count")
    )
    return salted_join(track_entries, duplicate_counts, ["id"])


def artist_weights(entries: DataFrame, k: int = 50) -> DataFrame:
    """Return each playlist's top ``k`` artist names by weight, among those with 2+ tracks in it."""
    artists = (
        aggregate_weights(entries, "playlist_source", "artist", "id")
        .groupBy("playlist_source", "artist")
        .agg(
            count("*").alias("unique_tracks"),
            F.sum("weight").alias("total_weighted_entries"),
            rounded_mean("weight", 2).alias("avg_weight_per_track"),
            F.max("weight").alias("highest_weight"),
        )
        .filter("unique_tracks > 1")
    )
    sort_keys = descending_sort_keys("total_weighted_entries", "artist")
    top_artists = top_k_per_key(artists, ["playlist_source"], sort_keys, k)
    return top_artists.select(
        "playlist_source", "ordinal", *artists.drop("playlist_source").columns
    )


def album_weights(entries: DataFrame) -> DataFrame:
    """Return each album's distinct and repeated track counts and its min and max track weight."""
    return (
        aggregate_weights(entries.filter(col("album_id").isNotNull()), "album_id", "id")
        .groupBy("album_id")
        .agg(
            count("*").alias("unique_tracks"),
            count_if(col("weight") > 1).alias("repeated_tracks"),
            F.min("weight").alias("min_weight"),
            F.max("weight").alias("max_weight"),
        )
    )
