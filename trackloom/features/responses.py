"""Flatten and deduplicate raw API responses and checkpoint files to one feature row per track."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    array_size,
    arrays_zip,
    coalesce,
    col,
    desc,
    explode_outer,
    from_json,
    isnull,
    json_object_keys,
    lit,
    posexplode,
    sort_array,
    when,
)

from trackloom.entries import distinct_track_ids
from trackloom.functions.documents import parse_document
from trackloom.operators.ranking import first_per_key
from trackloom.sources.schemas import MEASURE_FIELDS, MEASURES

FEATURE_COLUMNS = ("track_id", *MEASURES, "fetched_at")

_NON_EMPTY_OBJECT = r'\A\{\s*"'


def explode_batch_responses(batches: DataFrame) -> DataFrame:
    """Explode batches into one row per non-null response, with its ``batch_id`` and ``answer_no``.

    Responses are matched to requested ids by array position, ignoring the id in the payload.
    """
    exploded = posexplode(arrays_zip("ids", "audio_features")).alias(
        "answer_no", "pair"
    )
    return (
        batches.select("batch_id", "fetched_at", exploded)
        .filter(col("pair.ids").isNotNull() & col("pair.audio_features").isNotNull())
        .select(
            col("pair.ids").alias("track_id"),
            *(f"pair.audio_features.{measure}" for measure in MEASURES),
            "fetched_at",
            "batch_id",
            "answer_no",
        )
    )


def get_latest_responses(responses: DataFrame) -> DataFrame:
    """Return the latest ``explode_batch_responses`` row for each track.

    Rows with a null ``batch_id`` rank last, regardless of their timestamp.
    """
    order_by = [
        isnull("batch_id"),
        desc("fetched_at"),
        desc("batch_id"),
        desc("answer_no"),
    ]
    return first_per_key(responses, ["track_id"], order_by)


def features_for_entries(batches: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the latest fetched features for the tracks in ``entries``."""
    stored_ids = distinct_track_ids(entries).toDF("track_id")
    latest_features = get_latest_responses(explode_batch_responses(batches)).select(
        *FEATURE_COLUMNS
    )
    return latest_features.join(stored_ids, "track_id")


def failed_batches(batches: DataFrame) -> DataFrame:
    """Return the requests with no response, an error status, or fewer results than ids."""
    requested_count = array_size("ids")
    response_count = array_size("audio_features")
    reason = (
        when(response_count.isNull(), "no_response")
        .when(col("http_status") >= 400, "error_status")
        .when(response_count < requested_count, "short_response")
    )
    return batches.filter(reason.isNotNull()).select(
        "batch_id",
        "fetched_at",
        "http_status",
        requested_count.alias("requested"),
        coalesce(response_count, lit(0)).alias("answered"),
        reason.alias("reason"),
    )


def explode_checkpoint_features(checkpoints: DataFrame) -> DataFrame:
    """Explode each checkpoint's ``features`` map into one row per track id.

    Nulls and empty objects are dropped. A checkpoint that is not a JSON object with a ``features``
    object yields one row with ``readable`` set to false, so a single parse produces both the
    features and the unreadable checkpoints.
    """
    feature_map = col("checkpoint.features")
    parsed = parse_document("body", "STRUCT<features: MAP<STRING, STRING>>")
    return (
        checkpoints.withColumn("checkpoint", parsed)
        .select(
            "checkpoint_id",
            col("saved_at").alias("fetched_at"),
            feature_map.isNotNull().alias("readable"),
            explode_outer(feature_map).alias("track_id", "feature"),
        )
        .filter(~col("readable") | col("feature").rlike(_NON_EMPTY_OBJECT))
        .withColumn("measures", from_json("feature", MEASURE_FIELDS))
        .withColumnRenamed("feature", "raw_json")
        .select(
            "track_id",
            "raw_json",
            "measures.*",
            "fetched_at",
            "checkpoint_id",
            "readable",
        )
    )


def get_latest_checkpoint_features(checkpoint_features: DataFrame) -> DataFrame:
    """Return the latest ``explode_checkpoint_features`` row for each track."""
    return _deduplicate_checkpoint_features(checkpoint_features).select(
        *FEATURE_COLUMNS
    )


def raw_features(checkpoint_features: DataFrame) -> DataFrame:
    """Return the latest checkpoint features per track, with ``raw_json`` and its ``raw_keys``."""
    keys = array_join(sort_array(json_object_keys("raw_json")), ",").alias("raw_keys")
    return _deduplicate_checkpoint_features(checkpoint_features).select(
        "track_id", "raw_json", keys, *MEASURES, "fetched_at"
    )


def unreadable_checkpoints(checkpoint_features: DataFrame) -> DataFrame:
    """Return the checkpoints that ``explode_checkpoint_features`` could not parse."""
    unreadable = checkpoint_features.filter(~col("readable"))
    return unreadable.select("checkpoint_id", col("fetched_at").alias("saved_at"))


def _deduplicate_checkpoint_features(checkpoint_features: DataFrame) -> DataFrame:
    order_by = [desc("fetched_at"), desc("checkpoint_id")]
    return first_per_key(checkpoint_features.filter("readable"), ["track_id"], order_by)
