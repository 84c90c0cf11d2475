"""Audio feature coverage of stored tracks, and request batching for missing features."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from trackloom.defaults import BATCH_SIZE
from trackloom.entries import distinct_track_ids
from trackloom.functions.numbers import ceil_div, floor_div
from trackloom.operators.numbering import with_ordinal
from trackloom.operators.skew import salted_join


def missing_features(entries: DataFrame, features: DataFrame) -> DataFrame:
    """Return each distinct track ``id`` that has no feature row."""
    return (
        _join_feature_ids(entries, features)
        .filter(col("track_id").isNull())
        .select("id")
    )


def feature_coverage(entries: DataFrame, features: DataFrame) -> DataFrame:
    """Return one row counting tracks with and without features, and the requests still needed."""
    missing_count = count("*") - count("track_id")
    return _join_feature_ids(entries, features).agg(
        count("*").alias("unique_tracks"),
        count("track_id").alias("existing"),
        missing_count.alias("remaining"),
        ceil_div(missing_count, BATCH_SIZE).alias("batches"),
    )


def feature_request_batches(
    entries: DataFrame, features: DataFrame, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Assign tracks without features to request batches of ``batch_size``, in id order."""
    index = col("ordinal") - 1
    return with_ordinal(missing_features(entries, features), [col("id")]).select(
        "id",
        floor_div(index, batch_size).alias("batch_no"),
        (index % batch_size).cast("int").alias("pos_in_batch"),
    )


def enrich_entries(entries: DataFrame, features: DataFrame) -> DataFrame:
    """Inner join entries to their audio features, keeping duplicate entries."""
    measures = features.drop("fetched_at").withColumnsRenamed(
        {"track_id": "id", "duration_ms": "feature_duration_ms"}
    )
    return salted_join(entries.drop("fetched_at"), measures, ["id"])


def _join_feature_ids(entries: DataFrame, features: DataFrame) -> DataFrame:
    """Left join distinct track ids to feature ids.

    An anti join is avoided because Catalyst would push it below the ``distinct``.
    """
    ids = distinct_track_ids(entries)
    return ids.join(features.select("track_id"), col("id") == col("track_id"), "left")
