"""Normalize flat entries into a catalog of tracks, artists, albums and playlist memberships.

Conflicts are resolved by last write wins: a catalog row takes all its values, including nulls, from
the latest fetched entry for its key. Ties are broken by ascending attribute values.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    isnull,
    lit,
    monotonically_increasing_id,
    when,
    xxhash64,
)

from trackloom.functions.dates import descending_time_key
from trackloom.functions.ordering import min_struct
from trackloom.operators.skew import salted_join
from trackloom.sources.schemas import TRACK_METADATA

_TRACK_ATTRIBUTES = (
    "name",
    "artist_id",
    "album_id",
    "duration_ms",
    "popularity",
    "explicit",
    "isrc",
)


def catalog_tracks(entries: DataFrame) -> DataFrame:
    """Return the latest record for each track id."""
    return _get_latest_per_key(entries, "id", *_TRACK_ATTRIBUTES)


def catalog_artists(entries: DataFrame) -> DataFrame:
    """Return the latest record for each artist id."""
    return _get_latest_per_key(entries, "artist_id", "artist").withColumnRenamed(
        "artist", "name"
    )


def catalog_albums(entries: DataFrame) -> DataFrame:
    """Return the latest record for each album id."""
    albums = _get_latest_per_key(
        entries, "album_id", "album", "release_date", "artist_id"
    )
    return albums.withColumnRenamed("album", "name")


def playlist_tracks(entries: DataFrame) -> DataFrame:
    """Build the playlist-track bridge table, one row per entry. Row ids are unique, with gaps."""
    return entries.select(
        monotonically_increasing_id().alias("row_id"),
        col("playlist_source").alias("playlist_id"),
        col("id").alias("track_id"),
        "added_at",
    )


def union_catalog(
    tracks: DataFrame, artists: DataFrame, albums: DataFrame
) -> DataFrame:
    """Union the three catalog tables, with ``entity`` as the discriminator column."""
    tables = {"track": tracks, "artist": artists, "album": albums}
    tagged = (
        table.withColumn("entity", lit(entity)) for entity, table in tables.items()
    )
    combined = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged)
    value_columns = [column for column in TRACK_METADATA if column in combined.columns]
    return combined.select("entity", "id", *value_columns, "entries")


def catalog_duplicates(entries: DataFrame) -> DataFrame:
    """Return duplicated tracks that have an artist, with the latest track and artist names."""
    duplicates = _get_latest_per_key(entries, "id", "name", "artist_id").filter(
        "entries > 1"
    )
    artist_names = (
        catalog_artists(entries).select("id", "name").toDF("artist_id", "artist")
    )
    with_artist = salted_join(duplicates, artist_names, ["artist_id"], census=entries)
    return with_artist.select(
        "id", "name", "artist", col("entries").alias("duplicate_count")
    )


def metadata_drift(entries: DataFrame) -> DataFrame:
    """Return the track ids with conflicting metadata and the columns that differ.

    Null counts as a distinct value. Drift is rare, so affected ids are first found by a 64-bit
    fingerprint of each entry's metadata, and only their entries are compared column by column.
    """
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    fingerprint = xxhash64(*TRACK_METADATA, *map(isnull, TRACK_METADATA))
    drift_flags = entries.groupBy("id").agg(
        (F.min(fingerprint) != F.max(fingerprint)).alias("drifts")
    )
    drifted_entries = salted_join(
        entries.select("id", *TRACK_METADATA), drift_flags.filter("drifts"), ["id"]
    )

    def get_name_if_drifted(column: str) -> Column:
        is_partly_null = count(column).between(1, count("*") - 1)
        return when((F.min(column) != F.max(column)) | is_partly_null, column)

    return (
        drifted_entries.groupBy("id", *TRACK_METADATA)
        .count()
        .groupBy("id")
        .agg(
            count("*").alias("variants"),
            F.sum("count").alias("entries"),
            concat_ws(",", *map(get_name_if_drifted, TRACK_METADATA)).alias(
                "drifted_columns"
            ),
        )
    )


def _get_latest_per_key(entries: DataFrame, key: str, *value_columns: str) -> DataFrame:
    return (
        entries.filter(col(key).isNotNull())
        .withColumn("age", descending_time_key("fetched_at"))
        .groupBy(col(key).alias("id"))
        .agg(
            min_struct("age", *value_columns).alias("latest"),
            count("*").alias("entries"),
        )
        .select("id", *(f"latest.{column}" for column in value_columns), "entries")
    )
