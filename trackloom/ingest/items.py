"""Parse and validate playlist items, the service's nested JSON representation of entries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    get,
    get_json_object,
    json_object_keys,
    lit,
    when,
)

from trackloom.functions.dates import parse_service_timestamp
from trackloom.functions.documents import is_well_formed, parse_document
from trackloom.sources.schemas import ITEM_COLUMNS

_ITEM_SCHEMA = """
    STRUCT<
        added_at: STRING,
        track: STRUCT<
            id: STRING, name: STRING, duration_ms: INT, popularity: INT, explicit: BOOLEAN,
            artists: ARRAY<STRUCT<id: STRING, name: STRING>>,
            album: STRUCT<id: STRING, name: STRING, release_date: STRING>,
            external_ids: STRUCT<isrc: STRING>
        >
    >
"""


def flatten_items(df: DataFrame, *, absent_explicit: bool | None = False) -> DataFrame:
    """Parse the item in ``raw_json`` and add its entry columns and ``reject_reason``.

    Only the first artist is kept. Missing fields are null, except that a missing ``explicit`` key
    defaults to ``absent_explicit``. ``reject_reason`` is ``no_track``, ``no_id``, or null for a
    valid item.
    """
    track = col("item.track")
    artist = get(track["artists"], 0)
    reason = when(track.isNull(), "no_track").when(~is_non_empty(track["id"]), "no_id")
    columns = {
        "id": track["id"],
        "name": track["name"],
        "artist": artist["name"],
        "artist_id": artist["id"],
        "album": track["album"]["name"],
        "album_id": track["album"]["id"],
        "release_date": track["album"]["release_date"],
        "duration_ms": track["duration_ms"],
        "popularity": track["popularity"],
        "explicit": coalesce(
            track["explicit"], when(_omits_explicit(), absent_explicit)
        ),
        "isrc": track["external_ids"]["isrc"],
        "added_at": parse_service_timestamp(col("item.added_at")),
        "reject_reason": reason,
    }
    parsed = df.withColumn("item", parse_document("raw_json", _ITEM_SCHEMA))
    return parsed.withColumns(columns).drop("item")


def is_non_empty(column: Column) -> Column:
    """Check that a value is neither null nor empty. Whitespace-only strings are non-empty."""
    return coalesce(column != "", lit(False))


def valid_items(items: DataFrame) -> DataFrame:
    """Filter flattened items to those with a track id, an entry's only required field."""
    return items.filter(col("id") != "")


def typed_raw_items(raw_items: DataFrame) -> DataFrame:
    """Return all archived items, including invalid ones, with typed columns and the raw JSON."""
    flattened = flatten_items(
        raw_items.withColumnRenamed("id", "row_id"), absent_explicit=None
    )
    return flattened.select(
        "row_id", "playlist_source", *ITEM_COLUMNS, "fetched_at", "raw_json"
    )


def flatten_raw_items(raw_items: DataFrame) -> DataFrame:
    """Apply ``flatten_items`` to archived items, renaming the archive's ``id`` to ``row_id``."""
    return flatten_items(raw_items.withColumnRenamed("id", "row_id"))


def valid_entries(flat_raw_items: DataFrame) -> DataFrame:
    """Return one entry per valid row of ``flatten_raw_items``, without deduplicating."""
    return valid_items(flat_raw_items).select(*ITEM_COLUMNS, "playlist_source")


def raw_item_entries(raw_items: DataFrame) -> DataFrame:
    """Return one entry per valid archived item, without deduplicating."""
    return valid_entries(flatten_raw_items(raw_items))


def raw_item_rejects(flat_raw_items: DataFrame) -> DataFrame:
    """Return the corrupt lines and invalid items in landed ``flatten_raw_items``, with reasons."""
    reason = (
        when(col("damaged_text").isNotNull(), "damaged_line")
        .when(~is_well_formed("raw_json"), "malformed_item")
        .otherwise(col("reject_reason"))
    )
    return flat_raw_items.filter(col("reject_reason").isNotNull()).select(
        "row_id",
        "playlist_source",
        reason.alias("reason"),
        coalesce("damaged_text", "raw_json").alias("raw_text"),
        col("damaged_file").alias("file"),
    )


def _omits_explicit() -> Column:
    """Check whether the track's raw JSON lacks the ``explicit`` key.

    Parsing with a schema cannot distinguish a missing key from a JSON null.
    """
    keys = json_object_keys(get_json_object("raw_json", "$.track"))
    return ~array_contains(keys, "explicit")
