"""Detect duplicate and near-duplicate playlists by comparing their sets of distinct track ids."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit

from trackloom.entries import filter_by_playlists, aggregate_weights
from trackloom.operators.prefix_filter import SimilarityThreshold
from trackloom.operators.similarity import find_similar_groups, find_similar_pairs
from trackloom.operators.skew import salted_join
from trackloom.sources.scratch import materialize

MERGE_THRESHOLD = SimilarityThreshold(min_jaccard=Fraction(1, 2), min_shared=5)


def similar_playlists(
    entries: DataFrame, threshold: SimilarityThreshold = MERGE_THRESHOLD
) -> DataFrame:
    """Return every pair of playlists that meets the similarity threshold for merging.

    n copies of a playlist produce n(n - 1)/2 rows; ``playlist_merge_groups`` produces only n.
    """
    pairs = find_similar_pairs(_materialize_members(entries).drop("weight"), threshold)
    union_size = col("a_size") + col("b_size") - col("in_both")
    return pairs.select(
        col("a").alias("playlist_a"),
        col("b").alias("playlist_b"),
        col("a_size").alias("a_unique"),
        col("b_size").alias("b_unique"),
        "in_both",
        (col("in_both") / union_size).alias("jaccard"),
    )


def playlist_merge_groups(
    entries: DataFrame, threshold: SimilarityThreshold = MERGE_THRESHOLD
) -> DataFrame:
    """Return each playlist with its connected component of similar playlists and the merged size.

    A playlist with no match forms a group of one.
    """
    members = _materialize_members(entries)
    playlist_groups = materialize(
        find_similar_groups(members.drop("weight"), threshold), "playlist-groups"
    )
    playlist_sizes = members.groupBy("set_id").agg(
        F.sum("weight").alias("entries"), count("*").alias("tracks")
    )
    group_sizes = (
        salted_join(members, playlist_groups, ["set_id"])
        .groupBy("group_id")
        .agg(
            count_distinct("set_id").alias("group_size"),
            F.sum("weight").alias("group_entries"),
            count_distinct("token").alias("group_tracks"),
        )
    )
    return playlist_sizes.join(
        salted_join(playlist_groups, group_sizes, ["group_id"]), "set_id", "left"
    ).select(
        col("set_id").alias("playlist_source"),
        coalesce("group_id", "set_id").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        coalesce("group_entries", "entries").alias("group_entries"),
        coalesce("group_tracks", "tracks").alias("group_tracks"),
    )


def _materialize_members(entries: DataFrame) -> DataFrame:
    members = aggregate_weights(entries, "playlist_source", "id").toDF(
        "set_id", "token", "weight"
    )
    return materialize(members, "playlist-members")
