"""Jobs that export the library as JSON, CSV or a normalized catalog."""

from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from trackloom.concurrency import run_concurrently
from trackloom.defaults import FIRST_PLAYLIST, SECOND_PLAYLIST
from trackloom.entries import TRACK_LISTING_COLUMNS, filter_by_playlists
from trackloom.library import catalog
from trackloom.library.summary import combined_stats, playlist_comparison
from trackloom.merge.dedup import build_variant_provenance, aggregate_track_variants
from trackloom.merge.preview import build_nested_dry_run
from trackloom.operators.nesting import row_as_struct
from trackloom.overlap.pairs import pair_sizes
from trackloom.sources.exports import ExportFolder
from trackloom.sources.formats import CSV, JSON_LINES
from trackloom.sources.readers import read_entries
from trackloom.sources.scratch import materialize
from trackloom.sources.tables import OutputFolder
from trackloom.weights.favorites import track_weights

CSV_COLUMNS = {
    "id": "STRING",
    "name": "STRING",
    "artist": "STRING",
    "album": "STRING",
    "added_at": "TIMESTAMP_NTZ",
    "duration_ms": "INT",
    "popularity": "INT",
    "isrc": "STRING",
}


class JsonExports(NamedTuple):
    """The exports written by ``export_analysis_json``, read back from storage."""

    weight_analysis_p1: DataFrame
    deduplicated_tracks: DataFrame
    playlist_comparison: DataFrame
    summary: DataFrame


class Catalog(NamedTuple):
    """The tables written by ``normalize_catalog``."""

    tracks: DataFrame
    artists: DataFrame
    albums: DataFrame
    playlist_tracks: DataFrame


def export_analysis_json(
    spark: SparkSession,
    entries: str,
    output: str,
    *,
    first: str = FIRST_PLAYLIST,
    second: str = SECOND_PLAYLIST,
) -> JsonExports:
    """Export weights, deduplicated tracks, the playlist comparison and a summary as JSON.

    Each export is a folder of plain JSON Lines files with null fields included. A rerun
    overwrites the previous exports.
    """
    folder = OutputFolder(spark, output)
    entries_df = read_entries(spark, entries)
    variants, pair_entries = materialize_variants_and_pair(entries_df, first, second)
    summary = spark.range(1, numPartitions=1).select(
        row_as_struct(combined_stats(variants)).alias("basic_stats"),
        row_as_struct(pair_sizes(pair_entries, first, second)).alias("cross_playlist"),
        row_as_struct(build_nested_dry_run(pair_entries, first, second)).alias(
            "dry_run_report"
        ),
    )
    exports = {
        "weight_analysis_p1": track_weights(pair_entries, first),
        "deduplicated_tracks": build_variant_provenance(variants),
        "playlist_comparison": playlist_comparison(entries_df),
        "summary": summary,
    }
    writes = (
        partial(folder.export(name, JSON_LINES).replace, df)
        for name, df in exports.items()
    )
    return JsonExports(*run_concurrently(spark, *writes))


def materialize_variants_and_pair(
    library: DataFrame, first: str, second: str
) -> list[DataFrame]:
    """Materialize the track variants and two playlists' entries to avoid rescanning the library."""
    pair_entries = filter_by_playlists(library, first, second).select(
        "playlist_source", *TRACK_LISTING_COLUMNS, "album", "added_at"
    )
    return run_concurrently(
        library.sparkSession,
        lambda: materialize(
            aggregate_track_variants(library, first, second), "variants"
        ),
        lambda: materialize(pair_entries, "pair"),
    )


def compute_export_totals(exports: JsonExports) -> DataFrame:
    """Return the row, entry and unique track counts of each export for reconciliation."""
    aggregates_by_export = {
        "weight_analysis_p1": (F.sum("weight"), count_distinct("id")),
        "deduplicated_tracks": (F.sum("total_weight"), count_distinct("id")),
        "playlist_comparison": (F.sum("entries"), F.sum("unique_tracks")),
        "summary": (
            F.sum("basic_stats.total_entries"),
            F.sum("basic_stats.unique_tracks"),
        ),
    }
    totals = (
        getattr(exports, name).agg(lit(name), count("*"), *aggregates)
        for name, aggregates in aggregates_by_export.items()
    )
    all_totals = reduce(DataFrame.union, totals)
    return all_totals.toDF(
        "export_name", "row_count", "entries", "unique_tracks"
    ).fillna(0)


def export_csv(spark: SparkSession, entries: str, output: str) -> DataFrame:
    """Export all entries as flat UTF-8 CSV files with a header, and read them back."""
    ExportFolder(spark, output, CSV).replace(
        read_entries(spark, entries).select(*CSV_COLUMNS)
    )
    return read_csv_export(spark, output)


def read_csv_export(spark: SparkSession, location: str) -> DataFrame:
    """Read entries from CSV files written by ``export_csv``. Empty fields are read as null."""
    schema = ", ".join(f"{name} {data_type}" for name, data_type in CSV_COLUMNS.items())
    return ExportFolder(spark, location, CSV).read(schema)


def normalize_catalog(spark: SparkSession, entries: str, output: str) -> Catalog:
    """Normalize the entries into track, artist, album and playlist membership tables."""
    folder = OutputFolder(spark, output)
    entries_df = read_entries(spark, entries)
    tables = {
        "tracks": catalog.catalog_tracks(entries_df),
        "artists": catalog.catalog_artists(entries_df),
        "albums": catalog.catalog_albums(entries_df),
        "playlist_tracks": catalog.playlist_tracks(entries_df),
    }
    writes = (partial(folder.table(name).replace, df) for name, df in tables.items())
    return Catalog(*run_concurrently(spark, *writes))
