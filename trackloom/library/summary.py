"""Summary statistics for the library and for each playlist."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
)

from trackloom.entries import entry_counts, entry_weight
from trackloom.functions.durations import (
    MS_PER_HOUR,
    MS_PER_MINUTE,
    format_duration,
    format_hours_minutes,
)
from trackloom.functions.numbers import percentage, rounded_mean, rounded_ratio, total
from trackloom.operators.nesting import row_as_struct
from trackloom.operators.quantiles import small_domain_median, value_counts


def source_counts(entries: DataFrame) -> DataFrame:
    """Count entries and distinct tracks per playlist."""
    return entries.groupBy("playlist_source").agg(*entry_counts())


def ingest_summary(entries: DataFrame) -> DataFrame:
    """Count a load's non-empty playlists and sum their entry and distinct track counts."""
    return load_totals(source_counts(entries))


def load_totals(playlist_counts: DataFrame) -> DataFrame:
    """Aggregate the output of ``source_counts`` into the single ``ingest_summary`` row."""
    return playlist_counts.agg(
        count("*").alias("playlists"),
        total("entries").alias("total_entries"),
        total("unique_tracks").alias("total_unique"),
    )


def source_summary(entries: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Count entries, distinct tracks and duplicates per playlist, plus a library total row.

    The total row deduplicates tracks across playlists, so it is not the sum of the other rows. If
    ``counts`` (from ``source_counts``) is given, ``entries`` may be pre-aggregated across playlists.
    """
    counts = source_counts(entries) if counts is None else counts
    playlist_counts = counts.withColumn("is_total", lit(False))
    total_counts = entries.agg(
        total(entry_weight(entries)).alias("entries"),
        count_distinct("id").alias("unique_tracks"),
    ).withColumns({"playlist_source": lit("TOTAL"), "is_total": lit(True)})
    duplicates = col("entries") - col("unique_tracks")
    return playlist_counts.unionByName(total_counts).select(
        "playlist_source",
        "is_total",
        "entries",
        "unique_tracks",
        duplicates.alias("duplicates"),
        coalesce(percentage(duplicates, col("entries")), lit(0.0)).alias("dup_pct"),
    )


def library_stats(entries: DataFrame) -> DataFrame:
    """Compute library size, duration, popularity and explicit share after deduplication.

    A track with metadata drift in the selected columns counts once per variant in sums and means.
    """
    variants = entries.select(
        "id", "artist_id", "album_id", "duration_ms", "popularity", "explicit"
    ).distinct()
    stats = variants.agg(
        *_distinct_counts("artist_id", "album_id"),
        F.sum("duration_ms").alias("total_duration_ms"),
        avg("duration_ms").alias("avg_duration_ms"),
        F.min("duration_ms").alias("min_duration_ms"),
        F.max("duration_ms").alias("max_duration_ms"),
        rounded_mean("popularity", 1).alias("avg_popularity"),
        count_if("explicit").alias("explicit_count"),
    )
    return stats.withColumns(
        {
            "explicit_pct": percentage(col("explicit_count"), col("unique_tracks")),
            "total_label": format_hours_minutes(col("total_duration_ms")),
            "avg_label": format_duration(col("avg_duration_ms")),
            "min_label": format_duration(col("min_duration_ms")),
            "max_label": format_duration(col("max_duration_ms")),
        }
    )


def quick_stats(entries: DataFrame) -> DataFrame:
    """Summarize entries, tracks, artists, albums, hours and popularity, keeping duplicate rows."""
    return entries.agg(
        count("*").alias("total_entries"),
        *_distinct_counts("artist_id", "album_id"),
        rounded_ratio(F.sum("duration_ms"), MS_PER_HOUR, 1).alias("total_hours"),
        rounded_mean("popularity", 1).alias("avg_popularity"),
    )


def combined_stats(entries: DataFrame) -> DataFrame:
    """Compute statistics across all playlists, counting distinct artists and albums by name."""
    date_range = row_as_struct(_release_span(entries))
    weight = entry_weight(entries)
    return entries.agg(
        total(weight).alias("total_entries"),
        *_distinct_counts("artist", "album"),
        rounded_mean("popularity", 2, weight=weight).alias("avg_popularity"),
        rounded_mean("duration_ms", 2, MS_PER_MINUTE, weight).alias("avg_duration_min"),
    ).withColumns(
        {
            "oldest_track": date_range["oldest_release"],
            "newest_track": date_range["newest_release"],
        }
    )


def source_profile(entries: DataFrame) -> DataFrame:
    """Profile playlists by size, variety, popularity, duration, date range and explicit share."""
    playlist_col = "playlist_source"
    metrics = entries.groupBy(playlist_col).agg(
        count("*").alias("total_entries"),
        *_distinct_counts("artist", "album"),
        rounded_mean("popularity", 2).alias("avg_popularity"),
        rounded_mean("duration_ms", 2, MS_PER_MINUTE).alias("avg_duration_minutes"),
        percentage(count_if("explicit"), count("*"), 2).alias("explicit_percentage"),
    )
    # Popularity ranges from 0 to 100, so each playlist has at most 101 distinct values.
    medians = small_domain_median(
        value_counts(entries, "popularity", [playlist_col]), [playlist_col]
    )
    return (
        metrics.join(medians, playlist_col, "left")
        .join(_release_span(entries, playlist_col), playlist_col, "left")
        .select(
            playlist_col,
            "total_entries",
            "unique_tracks",
            "unique_artists",
            "unique_albums",
            "avg_popularity",
            col("median").alias("median_popularity"),
            "avg_duration_minutes",
            "oldest_release",
            "newest_release",
            "explicit_percentage",
        )
    )


def playlist_comparison(entries: DataFrame) -> DataFrame:
    """Compute a subset of the ``source_profile`` metrics for each playlist."""
    return entries.groupBy("playlist_source").agg(
        *entry_counts(),
        count_distinct("artist").alias("unique_artists"),
        rounded_mean("popularity", 2).alias("avg_popularity"),
        percentage(count_if("explicit"), count("*"), 2).alias("explicit_pct"),
    )


def _distinct_counts(artist_col: str, album_col: str) -> list[Column]:
    return [
        count_distinct("id").alias("unique_tracks"),
        count_distinct(artist_col).alias("unique_artists"),
        count_distinct(album_col).alias("unique_albums"),
    ]


def _release_span(entries: DataFrame, *group_cols: str) -> DataFrame:
    """Return the earliest and latest release date per group.

    Computed separately because a string min would force sort aggregation on the distinct counts.
    """
    return entries.groupBy(*group_cols).agg(
        F.min("release_date").alias("oldest_release"),
        F.max("release_date").alias("newest_release"),
    )
