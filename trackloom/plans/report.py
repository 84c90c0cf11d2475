"""The full library report."""

import logging
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, when

from trackloom.concurrency import run_concurrently
from trackloom.entries import aggregate_weights
from trackloom.library.artists import artist_counts
from trackloom.library.releases import release_years
from trackloom.library.summary import library_stats, source_counts, source_summary
from trackloom.overlap.tracks import overlap_degree, shared_tracks, track_reach
from trackloom.sources.readers import read_entries
from trackloom.sources.scratch import materialize
from trackloom.sources.tables import OutputFolder
from trackloom.weights.favorites import duplicated_tracks

log = logging.getLogger(__name__)

# Track columns required by the library-wide report sections.
_PROFILED_COLUMNS = (
    "id",
    "artist",
    "artist_id",
    "album_id",
    "release_date",
    "duration_ms",
    "popularity",
    "explicit",
)


class LibraryReport(NamedTuple):
    """The sections written by ``analyze_library``."""

    source_summary: DataFrame
    library_stats: DataFrame
    overlap_degree: DataFrame
    shared_tracks: DataFrame
    duplicated_tracks: DataFrame
    artist_counts: DataFrame
    release_years: DataFrame


def analyze_library(spark: SparkSession, entries: str, output: str) -> LibraryReport:
    """Write all seven report sections in full and log how many duplicates a merge would remove.

    The entries are scanned three times, once for each aggregate that the sections derive from.
    """
    folder = OutputFolder(spark, output)
    library = read_entries(spark, entries)
    reach, variants, playlist_counts = run_concurrently(
        spark,
        lambda: materialize(track_reach(library), "track-reach"),
        lambda: materialize(aggregate_weights(library, *_PROFILED_COLUMNS), "variants"),
        lambda: materialize(source_counts(library), "playlist-counts"),
    )
    sections = {
        "source_summary": lambda: source_summary(variants, playlist_counts),
        "library_stats": lambda: library_stats(variants),
        "overlap_degree": lambda: overlap_degree(reach, playlist_counts),
        "shared_tracks": lambda: shared_tracks(reach),
        "duplicated_tracks": lambda: duplicated_tracks(reach),
        "artist_counts": lambda: artist_counts(variants),
        "release_years": lambda: release_years(variants),
    }

    def write_section(name: str) -> DataFrame:
        return folder.table(name).replace(sections[name]())

    report = LibraryReport(
        *run_concurrently(spark, *(partial(write_section, name) for name in sections))
    )
    total_row = report.source_summary.filter("is_total").first()
    log.info(
        "%d unique tracks; merging removes %d duplicates (%.1f%%)",
        total_row.unique_tracks,
        total_row.duplicates,
        total_row.dup_pct,
    )
    return report


def build_report_index(report: LibraryReport) -> DataFrame:
    """Return each section's ``row_count`` and its ``total`` of duplicates, tracks or entries."""
    total_exprs = {
        "source_summary": F.sum(when(col("is_total"), col("duplicates"))),
        "library_stats": F.sum("unique_tracks"),
        "overlap_degree": F.sum("track_count"),
        "shared_tracks": count_distinct("id"),
        "duplicated_tracks": F.sum("weight"),
        "artist_counts": F.sum("total_entries"),
        "release_years": F.sum("track_count"),
    }
    summaries = (
        getattr(report, name).agg(lit(name), count("*"), total_exprs[name])
        for name in total_exprs
    )
    return (
        reduce(DataFrame.union, summaries)
        .toDF("section", "row_count", "total")
        .fillna(0)
    )
