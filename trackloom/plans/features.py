"""Jobs that update the audio feature table.

The result is written atomically to ``<output>/features``, so an interrupted run leaves the previous
table intact. To update in place, pass that same location as ``features``. Each row also records
the ``outcome`` of the latest upsert: inserted, replaced or kept.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from trackloom.concurrency import run_concurrently
from trackloom.features import responses
from trackloom.features.coverage import feature_coverage
from trackloom.operators.upsert import upsert
from trackloom.sources import schemas
from trackloom.sources.formats import JSON_LINES
from trackloom.sources.readers import (
    get_corrupt_records,
    read_entries,
    read_feature_checkpoints,
    read_features,
    read_raw_records,
)
from trackloom.sources.scratch import materialize
from trackloom.sources.tables import OutputFolder


class FeatureSyncResult(NamedTuple):
    """The tables written by ``sync_audio_features``."""

    features: DataFrame
    failed_batches: DataFrame
    damaged_batches: DataFrame
    coverage: DataFrame


class CheckpointUpsertResult(NamedTuple):
    """The tables written from checkpoint files."""

    features: DataFrame
    unreadable_checkpoints: DataFrame


def sync_audio_features(
    spark: SparkSession, entries: str, features: str, batches: str, output: str
) -> FeatureSyncResult:
    """Upsert the latest feature response for each track in ``entries`` and report coverage gaps."""
    folder = OutputFolder(spark, output)
    entries_df = read_entries(spark, entries)
    raw_batches = read_raw_records(spark, batches, schemas.FEATURE_BATCHES)
    parsed_batches = raw_batches.filter(col("damaged_text").isNull())
    synced_features, failed_batches, corrupt_batches = run_concurrently(
        spark,
        lambda: _upsert_feature_table(
            folder, features, responses.features_for_entries(raw_batches, entries_df)
        ),
        lambda: folder.table("failed_batches").replace(
            responses.failed_batches(parsed_batches)
        ),
        lambda: folder.table("damaged_batches").replace(
            get_corrupt_records(raw_batches)
        ),
    )
    coverage = folder.export("coverage", JSON_LINES).replace(
        feature_coverage(entries_df, synced_features)
    )
    return FeatureSyncResult(synced_features, failed_batches, corrupt_batches, coverage)


def upsert_feature_checkpoints(
    spark: SparkSession, features: str, checkpoints: str, output: str
) -> CheckpointUpsertResult:
    """Upsert features from checkpoint files, including those left by interrupted runs."""
    folder = OutputFolder(spark, output)
    checkpoints_df = read_feature_checkpoints(spark, checkpoints)
    candidates = materialize(
        responses.explode_checkpoint_features(checkpoints_df).drop("raw_json"),
        "feature-offers",
    )
    unreadable = responses.unreadable_checkpoints(candidates)
    return CheckpointUpsertResult(
        *run_concurrently(
            spark,
            lambda: _upsert_feature_table(
                folder, features, responses.get_latest_checkpoint_features(candidates)
            ),
            lambda: folder.table("unreadable_checkpoints").replace(unreadable),
        )
    )


def materialize_raw_features(
    spark: SparkSession, checkpoints: str, output: str
) -> CheckpointUpsertResult:
    """Build a feature table from checkpoint files only, keeping each row's raw JSON response."""
    folder = OutputFolder(spark, output)
    checkpoints_df = read_feature_checkpoints(spark, checkpoints)
    candidates = materialize(
        responses.explode_checkpoint_features(checkpoints_df), "feature-offers"
    )
    unreadable = responses.unreadable_checkpoints(candidates)
    return CheckpointUpsertResult(
        *run_concurrently(
            spark,
            lambda: folder.table("features").replace(
                responses.raw_features(candidates)
            ),
            lambda: folder.table("unreadable_checkpoints").replace(unreadable),
        )
    )


def _upsert_feature_table(
    folder: OutputFolder, features: str, updates: DataFrame
) -> DataFrame:
    """Upsert ``updates`` on ``track_id`` and write the result to the folder's feature table.

    An in-place update treats a missing table as empty. Otherwise, ``features`` must exist.
    """
    target = folder.table("features", schemas.FEATURES)
    in_place = features.rstrip("/") == target.location
    existing = (
        target.read_or_empty() if in_place else read_features(folder.spark, features)
    )
    return target.replace(upsert(existing, updates, "track_id"))
