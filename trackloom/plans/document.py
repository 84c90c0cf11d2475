"""Publish the full analysis as a single nested JSON document."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from trackloom.defaults import FIRST_PLAYLIST, SECOND_PLAYLIST
from trackloom.entries import filter_by_playlists
from trackloom.features.profile import feature_profile, mood_quadrants
from trackloom.functions.dates import timestamp_literal
from trackloom.functions.numbers import percentage, total
from trackloom.functions.ordering import descending_sort_keys, min_struct
from trackloom.library.releases import decade_profile
from trackloom.library.summary import combined_stats, playlist_comparison
from trackloom.operators.nesting import row_as_struct, rows_as_array, rows_as_map
from trackloom.operators.quantiles import small_domain_median, value_counts
from trackloom.operators.ranking import top_k
from trackloom.overlap.pairs import pair_sizes, weights_with_membership
from trackloom.plans.exports import materialize_variants_and_pair
from trackloom.sources.exports import ExportFolder
from trackloom.sources.formats import TEXT
from trackloom.sources.json_document import (
    render_document_lines,
    build_document_records,
)
from trackloom.sources.readers import read_entries, read_features
from trackloom.sources.scratch import materialize
from trackloom.weights.distribution import weight_bands
from trackloom.weights.timeline import duplication_cutoff

# Maps each band's label to its minimum weight.
_WEIGHT_BANDS = {"1": 1, "2-3": 2, "4-6": 4, "7-10": 7, "11+": 11}


def publish_analysis_document(
    spark: SparkSession,
    entries: str,
    features: str,
    output: str,
    *,
    first: str = FIRST_PLAYLIST,
    second: str = SECOND_PLAYLIST,
) -> DataFrame:
    """Write the full analysis as a single JSON document and return one row per value.

    The top-level keys are ``metadata``, ``weight_analysis``, ``musical_dna``, and the full arrays
    ``sources`` and ``deduplicated_tracks``. The arrays grow with the library, so the document is
    split into part files, which must be concatenated in file name order.
    """
    entries_df = read_entries(spark, entries)
    variants, pair_entries = materialize_variants_and_pair(entries_df, first, second)
    header = combined_stats(variants).select(
        _metadata(pair_entries, first, second).alias("metadata"),
        _build_weight_analysis(pair_entries, first, second).alias("weight_analysis"),
        _build_musical_dna(variants, read_features(spark, features)).alias(
            "musical_dna"
        ),
    )
    arrays = {
        "sources": playlist_comparison(entries_df),
        "deduplicated_tracks": _deduplicate_tracks(variants),
    }
    records = materialize(build_document_records(header, arrays), "document")
    lines = render_document_lines(records, header.columns, list(arrays))
    ExportFolder(spark, output, TEXT).replace(lines)
    return records


def _metadata(pair_entries: DataFrame, first: str, second: str) -> Column:
    """Build the ``metadata`` struct. Must be selected from the ``combined_stats`` result."""
    overlap = pair_sizes(pair_entries, first, second).select("in_both").scalar()
    return struct(
        timestamp_literal().alias("generated_at"),
        lit([first, second]).alias("compared_playlists"),
        "total_entries",
        "unique_tracks",
        overlap.alias("cross_playlist_overlap"),
    )


def _build_weight_analysis(pair_entries: DataFrame, first: str, second: str) -> Column:
    bands = weight_bands(filter_by_playlists(pair_entries, first), _WEIGHT_BANDS)
    top_tracks = top_k(
        weights_with_membership(pair_entries, first, second),
        descending_sort_keys("playlist1_weight", "name", "id", "artist", "album"),
        50,
    ).withColumn("in_playlist2", col("in_playlist2") == "Yes")
    cutoffs = duplication_cutoff(pair_entries)
    return struct(
        lit(first).alias("playlist"),
        rows_as_map(bands, "weight_bucket", "track_count").alias("distribution"),
        rows_as_array(top_tracks).alias("top_50"),
        rows_as_map(cutoffs, "playlist_source", "cutoff_month").alias(
            "weighting_ended"
        ),
    )


def _build_musical_dna(variants: DataFrame, features: DataFrame) -> Column:
    """Build the ``musical_dna`` struct. Must be selected from the ``combined_stats`` result."""
    popularity_counts = value_counts(variants, "popularity", weight="weight")
    median_popularity = small_domain_median(popularity_counts).scalar()
    explicit_count = total(when(col("explicit"), col("weight")))
    explicit_pct = variants.agg(percentage(explicit_count, F.sum("weight"), 2)).scalar()
    return struct(
        struct(
            "*",
            median_popularity.alias("median_popularity"),
            explicit_pct.alias("explicit_percentage"),
        ).alias("basic_stats"),
        rows_as_map(decade_profile(variants), "decade", "unique_tracks").alias(
            "decades"
        ),
        row_as_struct(feature_profile(variants, features)).alias("audio_features"),
        rows_as_map(mood_quadrants(features), "mood_quadrant", "percentage").alias(
            "moods"
        ),
    )


def _deduplicate_tracks(variants: DataFrame) -> DataFrame:
    canonical_variant = min_struct("name", "artist", "album")
    return variants.groupBy("id").agg(
        *(
            canonical_variant[column].alias(column)
            for column in ("name", "artist", "album")
        ),
        F.sum("weight").alias("total_weight"),
        F.sum("playlist1_count").alias("playlist1_weight"),
        (F.sum("playlist2_count") > 0).alias("in_playlist2"),
        F.min("first_added").alias("first_added"),
    )
