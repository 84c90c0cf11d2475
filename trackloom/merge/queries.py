"""Named queries that deduplicate the entries in a data directory, or preview their merge."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join

from trackloom.defaults import FIRST_PLAYLIST, QUERY_RUN_DATE, SECOND_PLAYLIST
from trackloom.merge import dedup, delivery, owners, parts, preview, recordings
from trackloom.sources.folder import read_table


def dedup_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated library, with one full row per track id."""
    return dedup.dedup_tracks(read_table(spark, data_dir, "tracks"))


def dedup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts before and after deduplication by id and name."""
    entries = read_table(spark, data_dir, "tracks")
    return dedup.dedup_audit(
        dedup.dedup_provenance(entries, FIRST_PLAYLIST, SECOND_PLAYLIST)
    )


def dedup_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each duplicated track with all its addition dates and source playlists."""
    entries = read_table(spark, data_dir, "tracks")
    return dedup.dedup_preview(entries, FIRST_PLAYLIST, SECOND_PLAYLIST)


def addition_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the additions of each duplicated track, one row per playlist and timestamp."""
    return dedup.addition_history(read_table(spark, data_dir, "tracks"))


def merge_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first playlist's top 10 tracks by weight, the first 20 merged, and the reduction."""
    return preview.merge_preview(read_table(spark, data_dir, "tracks"), FIRST_PLAYLIST)


def merge_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name and size of each playlist that the merge would create."""
    return parts.compute_part_sizes(_build_merge_plan(spark, data_dir))


def merge_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the playlists that the merge would create, with their description and visibility."""
    return parts.build_target_playlists(
        _build_merge_plan(spark, data_dir), parts.default_description(QUERY_RUN_DATE)
    )


def merge_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request batches that deliver the merged library, each with up to 100 ordered URIs."""
    batches = delivery.plan_batches(_build_merge_plan(spark, data_dir))
    return batches.withColumn("uris", array_join("uris", ","))


def approx_merge_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the track and part counts of each owner's merge."""
    return owners.approx_merge_sizes(
        read_table(spark, data_dir, "tracks"), read_table(spark, data_dir, "playlists")
    )


def unowned_playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the playlists excluded from per-owner merges."""
    return owners.unowned_playlists(
        read_table(spark, data_dir, "tracks"), read_table(spark, data_dir, "playlists")
    )


def isrc_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 recordings with the most track ids."""
    return recordings.isrc_variants(read_table(spark, data_dir, "tracks"))


def isrc_variant_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the titles and albums of the 20 recordings in ``isrc_variants``, one row each."""
    return recordings.isrc_variant_values(read_table(spark, data_dir, "tracks"))


def recording_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all track ids that share a recording with another track id."""
    return recordings.recording_groups(read_table(spark, data_dir, "tracks"))


def _build_merge_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    entries = read_table(spark, data_dir, "tracks")
    return parts.plan_merge(entries, parts.default_name(QUERY_RUN_DATE))
