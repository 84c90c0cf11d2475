"""Pipeline that loads all sources into shared entry and feature tables for the standard reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from trackloom.concurrency import run_concurrently
from trackloom.entries import aggregate_weights
from trackloom.operators.skew import salted_join
from trackloom.plans.report import analyze_library
from trackloom.sources.tables import OutputFolder
from trackloom.streaming.features import stream_feature_upsert
from trackloom.streaming.items import append_new_items
from trackloom.streaming.pages import stream_load_pages


def shared_library_run(
    spark: SparkSession,
    pages: str,
    raw_items: str,
    feature_batches: str,
    output: str,
    *,
    starting_features: str | None = None,
) -> DataFrame:
    """Incrementally load pages, raw items and feature responses, then write the library report.

    Writes the ``entries`` and ``features`` tables, rejected data and the ``report`` to ``output``.
    Every stage is checkpointed, so rerunning resumes an interrupted run or ingests new files.
    Returns each playlist's tracks with their weights and audio features.
    """
    folder = OutputFolder(spark, output)

    def load_entries() -> DataFrame:
        stream_load_pages(spark, pages, output)
        loaded_entries = append_new_items(spark, raw_items, output)
        analyze_library(spark, folder.path("entries"), folder.path("report"))
        return loaded_entries

    def load_features() -> DataFrame:
        return stream_feature_upsert(
            spark, feature_batches, output, starting_features=starting_features
        )

    entries, features = run_concurrently(spark, load_entries, load_features)
    audio_features = features.select(
        col("track_id").alias("id"),
        lit(True).alias("has_features"),
        "tempo",
        "energy",
        "valence",
    )
    weights = aggregate_weights(entries, "playlist_source", "id")
    return (
        salted_join(weights, audio_features, ["id"], "left", census=entries)
        .select(*weights.columns, *audio_features.columns[1:])
        .fillna({"has_features": False})
    )
