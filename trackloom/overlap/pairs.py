"""Compare a playlist with one other playlist or with all others. Tracks are matched by id only."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, lit, try_divide, when

from trackloom.entries import (
    TRACK_LISTING_COLUMNS,
    count_entries_in,
    filter_by_playlists,
    distinct_track_ids,
    aggregate_weights,
)
from trackloom.functions.ordering import min_struct
from trackloom.operators.skew import salted_join


def pair_membership(entries: DataFrame, first: str, second: str) -> DataFrame:
    """Label each track id in either playlist as ``both``, ``only_p1`` or ``only_p2``."""
    membership = (
        when(count_entries_in(second) == 0, "only_p1")
        .when(count_entries_in(first) == 0, "only_p2")
        .otherwise("both")
    )
    return (
        filter_by_playlists(entries, first, second)
        .groupBy("id")
        .agg(membership.alias("membership"))
    )


def pair_sizes(entries: DataFrame, first: str, second: str) -> DataFrame:
    """Return one row of distinct track counts: per playlist, shared, and exclusive to each."""
    membership = col("membership")
    return pair_membership(entries, first, second).agg(
        count_if(membership != "only_p2").alias("p1_unique"),
        count_if(membership != "only_p1").alias("p2_unique"),
        count_if(membership == "both").alias("in_both"),
        count_if(membership == "only_p1").alias("only_p1"),
        count_if(membership == "only_p2").alias("only_p2"),
    )


def pair_overlap(entries: DataFrame, first: str) -> DataFrame:
    """Compute the ``pair_sizes`` counts for ``first`` against every other playlist.

    ``p1_shared_pct`` is the percentage of the tracks in ``first`` found in the other playlist.
    """
    first_ids = _get_playlist_track_ids(entries, first).withColumn(
        "in_first", lit(True)
    )
    other_entries = entries.filter(col("playlist_source") != first).select(
        "playlist_source", "id"
    )
    sizes = (
        salted_join(other_entries.distinct(), first_ids, ["id"], "left", census=entries)
        .groupBy("playlist_source")
        .agg(count("*").alias("p2_unique"), count("in_first").alias("in_both"))
        .withColumn("p1_unique", first_ids.agg(count("*")).scalar())
    )
    in_both = col("in_both")
    return sizes.select(
        "playlist_source",
        "p1_unique",
        "p2_unique",
        in_both,
        (col("p1_unique") - in_both).alias("only_p1"),
        (col("p2_unique") - in_both).alias("only_p2"),
        try_divide(in_both * 100, "p1_unique").alias("p1_shared_pct"),
    )


def weights_with_membership(entries: DataFrame, first: str, second: str) -> DataFrame:
    """Return track weights for ``first``, with a ``Yes``/``No`` flag for presence in ``second``."""
    track_columns = [*TRACK_LISTING_COLUMNS, "album"]
    first_entries = filter_by_playlists(entries, first)
    second_ids = _get_playlist_track_ids(entries, second).withColumn(
        "found", lit("Yes")
    )
    return salted_join(
        aggregate_weights(first_entries, *track_columns),
        second_ids,
        ["id"],
        "left",
        census=first_entries,
    ).select(
        *track_columns,
        col("weight").alias("playlist1_weight"),
        coalesce("found", lit("No")).alias("in_playlist2"),
    )


def cross_playlist_favorites(entries: DataFrame, first: str, second: str) -> DataFrame:
    """Return the tracks repeated in both playlists, with their weight in each.

    Each track is labelled with its minimum ``(name, artist)``.
    """
    display_fields = min_struct("name", "artist")
    return (
        filter_by_playlists(entries, first, second)
        .groupBy("id")
        .agg(
            display_fields["name"].alias("name"),
            display_fields["artist"].alias("artist"),
            count_entries_in(first).alias("playlist1_weight"),
            count_entries_in(second).alias("playlist2_weight"),
        )
        .filter("playlist1_weight > 1 AND playlist2_weight > 1")
    )


def _get_playlist_track_ids(entries: DataFrame, playlist: str) -> DataFrame:
    return distinct_track_ids(filter_by_playlists(entries, playlist))
