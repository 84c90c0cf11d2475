"""Queries that need the raw JSON item archive. Malformed JSON is treated as having no fields."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    count,
    count_distinct,
    get_json_object,
    inline,
    json_object_keys,
    lit,
    map_keys,
    nullif,
    posexplode,
    sort_array,
    struct,
    to_json,
    try_variant_get,
    when,
)

from trackloom.functions.documents import is_well_formed, parse_document, parse_variant
from trackloom.operators.spread import ensure_parallelism

_CREDITS_SCHEMA = "STRUCT<track: STRUCT<id: STRING, artists: ARRAY<STRUCT<id: STRING, name: STRING>>>>"
_ALBUM_SCHEMA = (
    "STRUCT<track: STRUCT<id: STRING, album: STRUCT<id: STRING, total_tracks: INT>>>"
)


class JsonField(NamedTuple):
    """A JSON path such as ``$.track.artists[1].name``, extracted as a string or as nested JSON."""

    path: str
    as_document: bool = False


def json_project(raw_items: DataFrame, fields: Mapping[str, JsonField]) -> DataFrame:
    """Extract each field as a string column; null where the path is missing or JSON null."""

    def extract_field(field: JsonField) -> Column:
        if field.as_document:
            document = to_json(try_variant_get("item", field.path, "variant"))
            value = nullif(document, lit("null"))
        else:
            value = try_variant_get("item", field.path, "string")
        return coalesce(value, get_json_object("irregular_item", field.path))

    columns = [extract_field(field).alias(name) for name, field in fields.items()]
    return _parse_items(raw_items).select(col("id").alias("row_id"), *columns)


def json_key_sets(raw_items: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Count the items with each distinct set of object keys at each JSON path."""

    def extract_key_set(path: str) -> Column:
        keys = coalesce(
            map_keys(try_variant_get("item", path, "map<string, variant>")),
            array_distinct(json_object_keys(get_json_object("irregular_item", path))),
        )
        key_set = array_join(sort_array(keys), ",")
        return struct(lit(path).alias("path"), key_set.alias("key_set"))

    return (
        _parse_items(raw_items)
        .select(inline(array(*map(extract_key_set, paths))))
        .filter(col("key_set").isNotNull())
        .groupBy("path", "key_set")
        .agg(count("*").alias("item_count"))
    )


def artist_credits(raw_items: DataFrame) -> DataFrame:
    """Explode each item into one row per credited artist. Entries store only the first artist."""
    return (
        raw_items.withColumn("item", parse_document("raw_json", _CREDITS_SCHEMA))
        .select(
            col("id").alias("row_id"),
            posexplode("item.track.artists").alias("credit_no", "credit"),
            col("item.track.id").alias("track_id"),
        )
        .withColumns({"artist_id": col("credit.id"), "artist": col("credit.name")})
        .drop("credit")
    )


def album_completeness(raw_items: DataFrame) -> DataFrame:
    """Classify album coverage per playlist as ``full``, ``picked``, ``single`` or ``unknown``."""
    track = col("item.track")
    total_tracks = col("total_tracks")
    coverage = (
        when(total_tracks.isNull() | (total_tracks < 1), "unknown")
        .when(total_tracks == 1, "single")
        .when(col("saved_tracks") >= total_tracks, "full")
        .otherwise("picked")
    )
    return (
        raw_items.withColumn("item", parse_document("raw_json", _ALBUM_SCHEMA))
        .filter((track["id"] != "") & track["album"]["id"].isNotNull())
        .groupBy("playlist_source", track["album"]["id"].alias("album_id"))
        .agg(
            count_distinct(track["id"]).alias("saved_tracks"),
            F.max(track["album"]["total_tracks"]).alias("total_tracks"),
        )
        .withColumn("coverage", coverage)
    )


def _parse_items(raw_items: DataFrame) -> DataFrame:
    """Parse each item once, regardless of how many paths are extracted.

    Variants do not support duplicate keys, so items that have them fall back to the JSON string.
    """
    fallback_json = when(
        col("item").isNull() & is_well_formed("raw_json"), col("raw_json")
    )
    parsed = ensure_parallelism(raw_items).withColumn("item", parse_variant("raw_json"))
    return parsed.withColumn("irregular_item", fallback_json)
