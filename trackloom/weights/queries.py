"""Named queries on the track weights in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from trackloom.entries import TRACK_LISTING_COLUMNS, aggregate_weights
from trackloom.sources.folder import read_table
from trackloom.weights import distribution, favorites, timeline


def track_weights(
    spark: SparkSession, data_dir: str, playlist: str | None = None
) -> DataFrame:
    """Return each track's weight and date range, optionally filtered to one playlist."""
    return favorites.track_weights(read_table(spark, data_dir, "tracks"), playlist)


def duplicated_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all repeated tracks by descending weight."""
    weights = aggregate_weights(
        read_table(spark, data_dir, "tracks"), *TRACK_LISTING_COLUMNS
    )
    return favorites.duplicated_tracks(weights)


def top_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 most repeated tracks."""
    return favorites.top_weighted(read_table(spark, data_dir, "tracks"))


def duplicate_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all entries with a duplicated track id."""
    return favorites.duplicate_entries(read_table(spark, data_dir, "tracks"))


def artist_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each playlist's top 50 artists by total weight."""
    return favorites.artist_weights(read_table(spark, data_dir, "tracks"))


def album_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize weights per album to show whether whole albums or single tracks were repeated."""
    return favorites.album_weights(read_table(spark, data_dir, "tracks"))


def weight_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tracks and entries per playlist and weight band."""
    return distribution.weight_bands(read_table(spark, data_dir, "tracks"))


def weight_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 50-bin histogram of track weights within playlists."""
    return distribution.weight_histogram(read_table(spark, data_dir, "tracks"))


def monthly_duplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratio of entries to distinct tracks per playlist and month added."""
    return timeline.monthly_duplication(read_table(spark, data_dir, "tracks"))


def duplication_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month in which each playlist stopped repeating tracks."""
    return timeline.duplication_cutoff(read_table(spark, data_dir, "tracks"))


def weight_vs_first_added(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize weights by month first added to show whether favorites were added early."""
    return timeline.weight_vs_first_added(read_table(spark, data_dir, "tracks"))


def weight_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tracks whose weight is a high outlier among their playlist's repeated tracks."""
    return distribution.weight_outliers(read_table(spark, data_dir, "tracks"))
