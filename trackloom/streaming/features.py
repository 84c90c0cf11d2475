"""Streaming upserts of feature responses into the feature table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from trackloom.features.responses import (
    FEATURE_COLUMNS,
    explode_batch_responses,
    get_latest_responses,
)
from trackloom.sources import schemas
from trackloom.sources.readers import get_corrupt_records, stream_raw_records
from trackloom.sources.tables import OutputFolder
from trackloom.streaming.runner import append_idempotent, run_stream, upsert_once


def stream_feature_upsert(
    spark: SparkSession,
    batches: str,
    output: str,
    *,
    starting_features: str | None = None,
    file_format: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Upsert unprocessed responses and return the feature table.

    The table is ``<output>/features``, which any job can read. The latest response per track is
    kept, regardless of arrival order. The first run seeds the table from ``starting_features``,
    whose rows are replaced by any matching response. Corrupt records go to ``damaged_batches``.
    """
    folder = OutputFolder(spark, output)
    features = folder.table("features", schemas.STORED_FEATURES)
    if starting_features and not features.exists():
        features.start_from(starting_features)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        if not get_corrupt_records(batch_df).isEmpty():
            append_idempotent(
                folder.table("damaged_batches"), get_corrupt_records(batch_df), label
            )
        responses = get_latest_responses(explode_batch_responses(batch_df))
        upsert_once(
            features,
            "track_id",
            _drop_stale_responses(responses, features.read_or_empty()),
            label,
        )

    stream = stream_raw_records(
        spark, batches, schemas.FEATURE_BATCHES, file_format, files_per_batch
    )
    run_stream(stream, process_batch, folder.path("checkpoints/features"), poll_seconds)
    return features.read_or_empty().select(*FEATURE_COLUMNS)


def _drop_stale_responses(
    responses: DataFrame, stored_features: DataFrame
) -> DataFrame:
    """Keep the responses that are newer than their track's stored response, if there is one.

    Reads only four narrow columns of the stored rows that came from responses.
    """
    version = struct("fetched_at", "batch_id", "answer_no")
    stored_versions = stored_features.filter(col("batch_id").isNotNull()).select(
        "track_id", version.alias("stored")
    )
    is_newer = col("stored").isNull() | (version > col("stored"))
    return (
        responses.join(stored_versions, "track_id", "left")
        .filter(is_newer)
        .drop("stored")
    )
