"""Named queries that stream all available input from a data folder.

Each starts with no state, in a scratch folder, and returns the stream's output table.
"""

from pyspark.sql import DataFrame, SparkSession

from trackloom.sources.folder import get_table_path
from trackloom.sources.scratch import make_scratch_path
from trackloom.streaming import features, pages, weights


def stream_load_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all available pages and return the entry table."""
    pages_path = get_table_path(data_dir, "playlist_pages")
    return pages.stream_load_pages(
        spark, pages_path, make_scratch_path(spark, "stream")
    ).drop("fetched_at")


def stream_feature_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all available responses and return the feature table."""
    return features.stream_feature_upsert(
        spark,
        get_table_path(data_dir, "feature_batches"),
        make_scratch_path(spark, "stream"),
        starting_features=get_table_path(data_dir, "audio_features"),
    )


def stream_track_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all entries and return each track with its weight."""
    entries_path = get_table_path(data_dir, "tracks")
    return weights.stream_track_weights(
        spark, entries_path, make_scratch_path(spark, "stream")
    )


def stream_monthly_duplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all entries and return the duplication ratio per month."""
    entries_path = get_table_path(data_dir, "tracks")
    return weights.stream_monthly_duplication(
        spark, entries_path, make_scratch_path(spark, "stream")
    )
