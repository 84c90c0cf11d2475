"""Stateful streaming aggregations of track weights and duplication ratios.

The running counts live in Spark's state store, partitioned by key across the executors and saved
in the query's checkpoint.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from trackloom.functions.dates import truncate_to_month
from trackloom.merge.dedup import merged_tracks
from trackloom.operators.thinning import deduplicate_within_batches
from trackloom.sources.readers import stream_entries
from trackloom.sources.tables import OutputFolder
from trackloom.streaming.runner import run_stream, upsert_once

_TRACK_WEIGHTS_SCHEMA = """
    id STRING, name STRING, artist STRING, weight BIGINT, first_added TIMESTAMP_NTZ,
    last_added TIMESTAMP_NTZ
"""
_MONTHLY_DUPLICATION_SCHEMA = """
    month DATE, entries BIGINT, unique_placements BIGINT, repeats BIGINT, duplication_ratio DOUBLE
"""


def stream_track_weights(
    spark: SparkSession,
    entries: str,
    output: str,
    *,
    file_format: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Aggregate unprocessed entries and return each track with its weight.

    ``entries`` is a landing folder, or an entry table that other jobs append to. The result is
    written to the table ``<output>/weights``.
    """
    folder = OutputFolder(spark, output)
    source_metadata = folder.note("checkpoints/weights-source")
    stream = stream_entries(
        spark, entries, source_metadata, file_format, files_per_batch
    )
    weights = folder.table("weights", _TRACK_WEIGHTS_SCHEMA)
    process_batch = partial(upsert_once, weights, "id")
    run_stream(
        merged_tracks(stream),
        process_batch,
        folder.path("checkpoints/weights"),
        poll_seconds,
    )
    return weights.read_or_empty()


def stream_monthly_duplication(
    spark: SparkSession,
    entries: str,
    output: str,
    *,
    file_format: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Aggregate unprocessed entries and return the duplication ratio per month.

    A *placement* is a (playlist, track) pair. Further entries for it in the same month are repeats.
    The table ``months`` has one row per month, so each micro-batch simply replaces it.
    """
    folder = OutputFolder(spark, output)
    source_metadata = folder.note("checkpoints/months-source")
    monthly_counts = _count_monthly_repeats(
        stream_entries(spark, entries, source_metadata, file_format, files_per_batch)
    )
    months = folder.table("months", _MONTHLY_DUPLICATION_SCHEMA)
    checkpoint_path = folder.path("checkpoints/months")
    run_stream(
        monthly_counts,
        lambda batch_df, _: months.replace(batch_df),
        checkpoint_path,
        poll_seconds,
        "complete",
    )
    return months.read_or_empty()


def _count_monthly_repeats(entries: DataFrame) -> DataFrame:
    """Count entries, distinct placements and repeats per month.

    Streams do not support exact distinct counts, so each placement is counted when first seen.
    """
    dated_entries = entries.filter(col("added_at").isNotNull())
    occurrences = dated_entries.select(
        truncate_to_month("added_at").alias("month"), "playlist_source", "id"
    )
    is_placement = col("is_placement")
    entry_count = count_if(~is_placement)
    placement_count = count_if(is_placement)
    return (
        occurrences.select("month", lit(False).alias("is_placement"))
        .union(
            deduplicate_within_batches(occurrences)
            .dropDuplicates()
            .select("month", lit(True))
        )
        .groupBy("month")
        .agg(
            entry_count.alias("entries"),
            placement_count.alias("unique_placements"),
            (entry_count - placement_count).alias("repeats"),
            (entry_count / placement_count).alias("duplication_ratio"),
        )
    )
