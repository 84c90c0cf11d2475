"""Merge previews and dry-run reports, computed before anything is written."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct

from trackloom.entries import (
    TRACK_LISTING_COLUMNS,
    count_entries_in,
    filter_by_playlists,
    aggregate_weights,
)
from trackloom.functions.numbers import percentage, rounded_ratio, total
from trackloom.functions.ordering import descending_sort_keys
from trackloom.functions.text import truncate_text
from trackloom.merge.dedup import merged_tracks
from trackloom.merge.parts import library_order
from trackloom.operators.nesting import rows_as_array
from trackloom.operators.ranking import top_k

TOP_WEIGHTED_LIMIT = 10
PREVIEW_TRACK_LIMIT = 20

# Maps each section of the saved report to the dry-run columns nested under it.
_REPORT_SECTIONS = {
    "before": ["playlist_1_entries", "playlist_2_entries", "total_entries"],
    "after": ["unique_tracks"],
    "impact": ["duplicates_removed", "reduction_pct"],
    "overlap": ["only_p1", "only_p2", "in_both"],
    "weight_stats": ["highest_weight_p1", "avg_weight_p1", "tracks_with_duplicates_p1"],
}


def merge_preview(entries: DataFrame, playlist: str) -> DataFrame:
    """Return a playlist's top-weighted tracks, the first merged tracks and the percent reduction."""
    merged = merged_tracks(entries).select(*TRACK_LISTING_COLUMNS, "weight")
    top_weighted = _get_top_weighted_tracks(entries, playlist).withColumns(
        {"name": truncate_text("name", 40), "artist": truncate_text("artist", 25)}
    )
    return (
        top_weighted.select(lit("top_weighted").alias("section"), "*")
        .union(
            top_k(merged, library_order(), PREVIEW_TRACK_LIMIT).select(
                lit("merged"), "*"
            )
        )
        .withColumn(
            "reduction_pct",
            aggregate_weights(entries, "id").agg(_reduction_pct()).scalar(),
        )
    )


def dry_run(entries: DataFrame, first_playlist: str, second_playlist: str) -> DataFrame:
    """Return one row with the impact of merging two playlists and duplicate stats for the first."""
    if first_playlist == second_playlist:
        raise ValueError("A dry run needs two different playlists")
    in_first = col("in_first")
    in_second = col("in_second")
    tracks = (
        filter_by_playlists(entries, first_playlist, second_playlist)
        .groupBy(*TRACK_LISTING_COLUMNS, "album")
        .agg(
            count_entries_in(first_playlist).alias("in_first"),
            count_entries_in(second_playlist).alias("in_second"),
        )
        .groupBy("id")
        .agg(
            F.sum(in_first).alias("in_first"),
            F.sum(in_second).alias("in_second"),
            F.sum(in_first + in_second).alias("weight"),
            F.max(in_first).alias("heaviest_variant"),
            count_if(in_first > 0).alias("variants"),
            count_if(in_first > 1).alias("repeated_variants"),
        )
    )
    return tracks.agg(
        F.sum(in_first).alias("playlist_1_entries"),
        F.sum(in_second).alias("playlist_2_entries"),
        F.sum("weight").alias("total_entries"),
        count("*").alias("unique_tracks"),
        _duplicate_count().alias("duplicates_removed"),
        _reduction_pct().alias("reduction_pct"),
        count_if(in_second == 0).alias("only_p1"),
        count_if(in_first == 0).alias("only_p2"),
        count_if((in_first > 0) & (in_second > 0)).alias("in_both"),
        F.max("heaviest_variant").alias("highest_weight_p1"),
        rounded_ratio(F.sum(in_first), F.sum("variants"), 2).alias("avg_weight_p1"),
        F.sum("repeated_variants").alias("tracks_with_duplicates_p1"),
    ).fillna(0)


def build_nested_dry_run(
    entries: DataFrame, first_playlist: str, second_playlist: str
) -> DataFrame:
    """Return the ``dry_run`` row with its columns nested by report section."""
    sections = [
        struct(*columns).alias(name) for name, columns in _REPORT_SECTIONS.items()
    ]
    return dry_run(entries, first_playlist, second_playlist).select(*sections)


def flatten_dry_run(report: DataFrame) -> DataFrame:
    """Flatten a nested report back into the ``dry_run`` row."""
    return report.select(*(f"{section}.*" for section in _REPORT_SECTIONS))


def dry_run_report(
    entries: DataFrame, first_playlist: str, second_playlist: str
) -> DataFrame:
    """Return the nested ``dry_run`` report with track previews.

    The previews list the first playlist's top-weighted tracks and the first merged tracks.
    """
    merged = merged_tracks(
        filter_by_playlists(entries, first_playlist, second_playlist)
    ).select(*TRACK_LISTING_COLUMNS, "weight")
    return build_nested_dry_run(entries, first_playlist, second_playlist).withColumns(
        {
            "playlists": lit([first_playlist, second_playlist]),
            "top_weighted": rows_as_array(
                _get_top_weighted_tracks(entries, first_playlist)
            ),
            "first_tracks": rows_as_array(
                top_k(merged, library_order(), PREVIEW_TRACK_LIMIT)
            ),
        }
    )


def build_plan_report(plan: DataFrame) -> DataFrame:
    """Build a nested, single-row dry-run report for a merge plan over any number of playlists."""
    tracks = plan.select(*TRACK_LISTING_COLUMNS, "weight")
    top_weighted = top_k(
        tracks, descending_sort_keys("weight", "name", "id"), TOP_WEIGHTED_LIMIT
    )
    first_tracks = plan.filter(col("ordinal") <= PREVIEW_TRACK_LIMIT).select(
        "ordinal", *tracks.columns
    )
    part_count = coalesce(F.max("part_no"), lit(0))
    reduction_pct = coalesce(_reduction_pct(), lit(0.0)).alias("reduction_pct")
    return plan.agg(
        struct(total("weight").alias("total_entries")).alias("before"),
        struct(count("*").alias("unique_tracks"), part_count.alias("parts")).alias(
            "after"
        ),
        struct(_duplicate_count().alias("duplicates_removed"), reduction_pct).alias(
            "impact"
        ),
    ).withColumns(
        {
            "top_weighted": rows_as_array(top_weighted),
            "first_tracks": rows_as_array(first_tracks),
        }
    )


def _get_top_weighted_tracks(entries: DataFrame, playlist: str) -> DataFrame:
    weights = aggregate_weights(
        filter_by_playlists(entries, playlist), *TRACK_LISTING_COLUMNS, "album"
    )
    order = descending_sort_keys("weight", "name", "id", "artist", "album")
    return top_k(weights, order, TOP_WEIGHTED_LIMIT).drop("album")


def _duplicate_count() -> Column:
    return total("weight") - count("*")


def _reduction_pct() -> Column:
    return percentage(_duplicate_count(), F.sum("weight"))
