"""Named queries on the overlap between playlists in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from trackloom.defaults import FIRST_PLAYLIST, SECOND_PLAYLIST
from trackloom.overlap import pairs, playlists, tracks
from trackloom.sources.folder import read_table


def shared_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a numbered list of the tracks that appear in more than one playlist."""
    return tracks.shared_tracks(
        tracks.track_reach(read_table(spark, data_dir, "tracks"))
    )


def overlap_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tracks by the number of playlists they appear in."""
    entries = read_table(spark, data_dir, "tracks")
    return tracks.overlap_degree(tracks.track_reach(entries), entries)


def overlap_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tracks only in the first playlist, only in one other, and in multiple playlists."""
    return tracks.overlap_classes(read_table(spark, data_dir, "tracks"), FIRST_PLAYLIST)


def pair_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each track in the two default playlists as shared or exclusive to one of them."""
    entries = read_table(spark, data_dir, "tracks")
    return pairs.pair_membership(entries, FIRST_PLAYLIST, SECOND_PLAYLIST)


def pair_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tracks shared by the two default playlists and those exclusive to each."""
    return pairs.pair_sizes(
        read_table(spark, data_dir, "tracks"), FIRST_PLAYLIST, SECOND_PLAYLIST
    )


def pair_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overlap between the first playlist and every other playlist."""
    return pairs.pair_overlap(read_table(spark, data_dir, "tracks"), FIRST_PLAYLIST)


def weights_with_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first playlist's track weights, flagging tracks that are also in the second."""
    entries = read_table(spark, data_dir, "tracks")
    return pairs.weights_with_membership(entries, FIRST_PLAYLIST, SECOND_PLAYLIST)


def cross_playlist_favorites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tracks repeated in both default playlists."""
    entries = read_table(spark, data_dir, "tracks")
    return pairs.cross_playlist_favorites(entries, FIRST_PLAYLIST, SECOND_PLAYLIST)


def similar_playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return playlist pairs with at least five shared tracks and Jaccard similarity >= 0.5."""
    return playlists.similar_playlists(read_table(spark, data_dir, "tracks"))


def playlist_merge_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate playlists transitively and report each group's merged size."""
    return playlists.playlist_merge_groups(read_table(spark, data_dir, "tracks"))
