"""Track deduplication, with provenance and audit reports for the removed duplicates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc_nulls_last,
    lit,
    struct,
    when,
)

from trackloom.entries import TRACK_LISTING_COLUMNS, date_span, aggregate_weights
from trackloom.functions.dates import format_timestamp
from trackloom.functions.numbers import total
from trackloom.functions.ordering import ascending, min_struct
from trackloom.operators.lists import sorted_list_per_key
from trackloom.operators.ranking import first_per_key
from trackloom.operators.skew import salted_join
from trackloom.sources.schemas import ITEM_COLUMNS, TRACK_METADATA
from trackloom.sources.scratch import materialize

_PROVENANCE_METADATA = (
    "artist",
    "album",
    "release_date",
    "duration_ms",
    "popularity",
    "isrc",
)


def dedup_tracks(entries: DataFrame) -> DataFrame:
    """Keep one full entry per track id, chosen deterministically regardless of row order.

    The first entry by name and artist is kept. Ties are broken by the latest ``added_at``, then by
    the remaining metadata in ascending order.
    """
    tiebreakers = [
        column for column in TRACK_METADATA if column not in ("name", "artist")
    ]
    order = [
        *ascending("name", "artist"),
        desc_nulls_last("added_at"),
        *ascending(*tiebreakers),
    ]
    return first_per_key(entries.select(*ITEM_COLUMNS), ["id"], order)


def merged_tracks(entries: DataFrame, *group_columns: str) -> DataFrame:
    """Return one row per track id, with its minimum (name, artist) pair, weight and date span.

    If ``group_columns`` are given, each group is merged separately. Supports streaming DataFrames.
    """
    return (
        entries.groupBy(*group_columns, "id")
        .agg(
            min_struct("name", "artist").alias("least"),
            count("*").alias("weight"),
            *date_span()
        )
        .select(
            *group_columns,
            "id",
            "least.name",
            "least.artist",
            "weight",
            "first_added",
            "last_added"
        )
    )


def aggregate_track_variants(
    entries: DataFrame, first_playlist: str, second_playlist: str
) -> DataFrame:
    """Aggregate ``weight``, date span and two playlists' entry counts by id and metadata.

    This is enough for any report that does not need a breakdown of the other playlists.
    """
    return _aggregate_counts(
        _with_initial_counts(entries, first_playlist, second_playlist),
        ["id", *TRACK_METADATA],
    )


def dedup_provenance(
    entries: DataFrame, first_playlist: str, second_playlist: str
) -> DataFrame:
    """Aggregate the date span and entry counts, for two playlists and overall, by id and name.

    Each metadata column takes its minimum non-null value, so values may come from different entries.
    """
    return build_variant_provenance(
        _with_initial_counts(entries, first_playlist, second_playlist)
    )


def build_variant_provenance(variants: DataFrame) -> DataFrame:
    """Compute ``dedup_provenance`` from the output of ``aggregate_track_variants``."""
    metadata_aggs = (F.min(column).alias(column) for column in _PROVENANCE_METADATA)
    return _aggregate_counts(
        variants, ["id", "name"], *metadata_aggs
    ).withColumnRenamed("weight", "total_weight")


def dedup_audit(provenance: DataFrame) -> DataFrame:
    """Return one row that reconciles the counts before and after ``dedup_provenance``.

    The overlap counts first-playlist entries, not distinct tracks, that also appear in the second.
    """
    shared_entries = when(col("playlist2_count") > 0, col("playlist1_count"))
    return provenance.agg(
        total("total_weight").alias("original_entries"),
        count("*").alias("unique_tracks"),
        total("playlist1_count").alias("p1_entries"),
        total("playlist2_count").alias("p2_entries"),
        total(shared_entries).alias("cross_playlist_overlap"),
        (total("total_weight") - count("*")).alias("duplicates_removed"),
    )


def addition_history(entries: DataFrame) -> DataFrame:
    """Count the additions of each duplicated track id by playlist and timestamp.

    This is the data in ``dedup_preview`` as rows instead of lists, so it scales to any track weight.
    """
    duplicate_ids = aggregate_weights(entries, "id").filter("weight > 1").select("id")
    additions = entries.select(*TRACK_LISTING_COLUMNS, "playlist_source", "added_at")
    duplicates = salted_join(additions, duplicate_ids, ["id"], "left_semi")
    return duplicates.groupBy(additions.columns).agg(count("*").alias("entries"))


def dedup_preview(
    entries: DataFrame, first_playlist: str, second_playlist: str
) -> DataFrame:
    """Return each duplicated track with all its addition dates and source playlists.

    Neither list is truncated, so a row takes about 20 bytes for each entry of its track.
    """
    track = struct(*TRACK_LISTING_COLUMNS).alias("track")
    added_at = coalesce(format_timestamp("added_at"), lit("null")).alias(
        "addition_dates"
    )
    history = addition_history(entries).select(
        track, added_at, "playlist_source", "entries"
    )
    history = materialize(history, "additions")

    def sum_entries_in(playlist: str) -> Column:
        return total(when(col("playlist_source") == playlist, col("entries")))

    counts = history.groupBy("track").agg(
        F.sum("entries").alias("duplicate_count"),
        sum_entries_in(first_playlist).alias("in_p1"),
        sum_entries_in(second_playlist).alias("in_p2"),
    )
    dates = sorted_list_per_key(
        history,
        ["track"],
        "addition_dates",
        piece_length=len("2020-03-15"),
        copies="entries",
    )
    playlists = sorted_list_per_key(
        history, ["track"], "playlist_source", piece_length=2
    )
    return (
        counts.filter("duplicate_count > 1")
        .join(dates, "track")
        .join(
            playlists.withColumnRenamed("playlist_source", "source_playlists"), "track"
        )
        .select("track.*", "*")
        .drop("track")
    )


def _with_initial_counts(
    entries: DataFrame, first_playlist: str, second_playlist: str
) -> DataFrame:
    return entries.withColumns(
        {
            "first_added": col("added_at"),
            "last_added": col("added_at"),
            "playlist1_count": col("playlist_source")
            .eqNullSafe(first_playlist)
            .cast("long"),
            "playlist2_count": col("playlist_source")
            .eqNullSafe(second_playlist)
            .cast("long"),
            "weight": lit(1),
        }
    )


def _aggregate_counts(
    counts: DataFrame, keys: list[str], *extra_aggs: Column
) -> DataFrame:
    sums = (
        F.sum(name).alias(name)
        for name in ("playlist1_count", "playlist2_count", "weight")
    )
    date_aggs = F.min("first_added").alias("first_added"), F.max("last_added").alias(
        "last_added"
    )
    return counts.groupBy(keys).agg(*extra_aggs, *date_aggs, *sums)
