"""Parse snapshots, the fetch checkpoint files that store a playlist's items from position 0.

A snapshot is ``complete`` if it is flagged as such or is a top-level array of items, ``partial`` if
it is any other JSON object with a ``tracks`` array, and ``unreadable`` otherwise.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    from_json,
    lit,
    posexplode_outer,
    regexp_extract,
    when,
)

from trackloom.functions.documents import parse_document
from trackloom.ingest.items import flatten_items, is_non_empty

_FILE_NAME_PATTERN = r"(?s)\Aplaylist_(.*)\.json\z"
_SNAPSHOT_SCHEMA = "STRUCT<tracks: ARRAY<STRING>, next_offset: BIGINT, complete: BOOLEAN, error: STRING>"


def snapshot_playlist_id() -> Column:
    """Extract ``playlist_id`` from a snapshot's file name, or null if the name does not match."""
    playlist_id = regexp_extract("file_name", _FILE_NAME_PATTERN, 1)
    return when(col("file_name").rlike(_FILE_NAME_PATTERN), playlist_id).alias(
        "playlist_id"
    )


def parse_snapshots(snapshots: DataFrame) -> DataFrame:
    """Parse each file into its state, raw ``items`` and resume offset (null if complete)."""
    body = col("body")
    normalized_body = when(
        body.rlike(r"\A\s*\["),
        concat(lit('{"complete":true,"tracks":'), body, lit("}")),
    ).otherwise(body)
    items = col("snapshot.tracks")
    is_readable = items.isNotNull()
    is_complete = col("snapshot.complete")
    saved_offset = coalesce("snapshot.next_offset", lit(0))
    state = (
        when(~is_readable, "unreadable")
        .when(is_complete, "complete")
        .otherwise("partial")
    )
    return snapshots.withColumn(
        "snapshot", parse_document(normalized_body, _SNAPSHOT_SCHEMA)
    ).select(
        "file_name",
        snapshot_playlist_id(),
        state.alias("state"),
        coalesce(array_size(items), lit(0)).cast("long").alias("item_count"),
        when(~is_readable, 0)
        .when(is_complete, None)
        .otherwise(saved_offset)
        .alias("resume_offset"),
        when(is_readable, col("snapshot.error")).alias("error"),
        items.alias("items"),
    )


def snapshot_status(snapshots: DataFrame) -> DataFrame:
    """Return each file's state, total and valid item counts, and resume offset."""

    def is_valid(item: Column) -> Column:
        return is_non_empty(from_json(item, "track STRUCT<id: STRING>")["track"]["id"])

    valid_count = coalesce(array_size(F.filter("items", is_valid)), lit(0))
    return parse_snapshots(snapshots).select(
        "file_name",
        "playlist_id",
        "state",
        "item_count",
        valid_count.cast("long").alias("valid_items"),
        "resume_offset",
        "error",
    )


def snapshot_items(snapshots: DataFrame) -> DataFrame:
    """Explode snapshots into one flattened row per item, including invalid items.

    A file without items yields one row with a null position.
    """
    exploded = parse_snapshots(snapshots).select(
        "*", posexplode_outer("items").alias("position", "raw_json")
    )
    flattened = flatten_items(exploded.drop("items"))
    return flattened.withColumn("position", col("position").cast("long")).drop(
        "raw_json"
    )


def snapshot_headers(items: DataFrame) -> DataFrame:
    """Select the ``parse_snapshots`` metadata columns from ``snapshot_items``, one row per file."""
    first_rows = items.filter(col("position").isNull() | (col("position") == 0))
    return first_rows.select(
        "file_name", "playlist_id", "state", "item_count", "resume_offset", "error"
    )
