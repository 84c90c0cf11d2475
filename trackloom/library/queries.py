"""Named queries that profile the library in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from trackloom.library import (
    artists,
    catalog,
    distributions,
    genres,
    growth,
    releases,
    summary,
)
from trackloom.sources.folder import read_table


def source_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entries and distinct tracks per playlist."""
    return summary.source_counts(read_table(spark, data_dir, "tracks"))


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-empty playlists and sum their entry and distinct track counts."""
    return summary.ingest_summary(read_table(spark, data_dir, "tracks"))


def source_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entries, distinct tracks and duplicates per playlist and in total."""
    return summary.source_summary(read_table(spark, data_dir, "tracks"))


def library_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute library size, duration, popularity and explicit share after deduplication."""
    return summary.library_stats(read_table(spark, data_dir, "tracks"))


def quick_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary totals, including duplicate entries."""
    return summary.quick_stats(read_table(spark, data_dir, "tracks"))


def combined_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics across all playlists, counting artists and albums by name."""
    return summary.combined_stats(read_table(spark, data_dir, "tracks"))


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile playlists by size, variety, popularity, duration, age and explicit share."""
    return summary.source_profile(read_table(spark, data_dir, "tracks"))


def artist_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a numbered list of all artists with at least two tracks."""
    return artists.artist_counts(read_table(spark, data_dir, "tracks"))


def top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 artists with the most distinct tracks."""
    return artists.top_artists(read_table(spark, data_dir, "tracks"))


def top_artists_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 artist names by distinct track count and by entry count."""
    return artists.top_artists_by_volume(read_table(spark, data_dir, "tracks"))


def top_artists_by_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most popular artist names among those with at least ten tracks."""
    return artists.top_artists_by_popularity(read_table(spark, data_dir, "tracks"))


def artist_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top 50 artists' share of the library."""
    return artists.artist_concentration(read_table(spark, data_dir, "tracks"))


def artist_gini(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Gini coefficient of track counts per artist."""
    return artists.artist_gini(read_table(spark, data_dir, "tracks"))


def genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entries, tracks and artists per genre."""
    return genres.genre_counts(
        read_table(spark, data_dir, "tracks"),
        read_table(spark, data_dir, "artist_genres"),
    )


def release_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct tracks per raw release year, with bars scaled to the largest count."""
    return releases.release_years(read_table(spark, data_dir, "tracks"))


def release_years_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct tracks per release year from 1990 onward."""
    return releases.release_years_since(read_table(spark, data_dir, "tracks"))


def yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean popularity and track duration per release year."""
    return releases.yearly_trend(read_table(spark, data_dir, "tracks"))


def decade_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute track counts, mean popularity and mean duration per release decade."""
    return releases.decade_profile(read_table(spark, data_dir, "tracks"))


def duration_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts of track duration per release decade."""
    return releases.duration_by_decade(read_table(spark, data_dir, "tracks"))


def popularity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 50-bin histogram of track popularity."""
    return distributions.popularity_histogram(read_table(spark, data_dir, "tracks"))


def duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 60-bin histogram of track durations up to ten minutes."""
    return distributions.duration_histogram(read_table(spark, data_dir, "tracks"))


def approx_library_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cumulative distinct tracks, artists and albums at the end of each month."""
    return growth.approx_library_growth(read_table(spark, data_dir, "tracks"))


def catalog_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate tracks with their current title and artist name."""
    return catalog.catalog_duplicates(read_table(spark, data_dir, "tracks"))


def metadata_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find track ids whose metadata differs between entries."""
    return catalog.metadata_drift(read_table(spark, data_dir, "tracks"))


def duration_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 shortest and the 20 longest tracks."""
    return distributions.duration_extremes(read_table(spark, data_dir, "tracks"))
