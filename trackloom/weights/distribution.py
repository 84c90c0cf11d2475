"""Distribution of track weights within playlists."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from trackloom.entries import TRACK_LISTING_COLUMNS, aggregate_weights
from trackloom.functions.bands import band_label
from trackloom.merge.dedup import merged_tracks
from trackloom.operators.histograms import histogram
from trackloom.operators.quantiles import (
    small_domain_median,
    small_domain_quantiles,
    value_counts,
)
from trackloom.operators.skew import salted_join
from trackloom.sources.scratch import materialize

# Maps each band's label to its minimum weight.
WEIGHT_BANDS = {"1 (unique)": 1, "2-3": 2, "4-6": 4, "7-10": 7, "11-20": 11, "20+": 21}


def weight_bands(
    entries: DataFrame, bands: Mapping[str, int] = WEIGHT_BANDS
) -> DataFrame:
    """Count tracks and their entries per playlist and weight band."""
    return (
        aggregate_weights(entries, "playlist_source", "id")
        .groupBy(
            "playlist_source", band_label(col("weight"), bands).alias("weight_bucket")
        )
        .agg(
            count("*").alias("track_count"), F.sum("weight").alias("total_occurrences")
        )
    )


def weight_histogram(entries: DataFrame, bins: int = 50) -> DataFrame:
    """Count tracks per weight bin across all playlists, and add the median weight."""
    # Cardinality is low: weights that sum to n entries have fewer than sqrt(2n) distinct values.
    counts = value_counts(aggregate_weights(entries, "playlist_source", "id"), "weight")
    binned = histogram(counts, "value", bins, weight="occurrences")
    return binned.withColumn("median_weight", small_domain_median(counts).scalar())


def weight_outliers(entries: DataFrame) -> DataFrame:
    """Return the tracks whose weight is an outlier among their playlist's repeated tracks.

    An outlier is a weight above the upper Tukey ``fence``, Q3 + 1.5 * IQR.
    """
    group_keys = ["playlist_source"]
    weights = merged_tracks(entries, *group_keys).select(
        *group_keys, *TRACK_LISTING_COLUMNS, "weight"
    )
    repeated_tracks = materialize(weights.filter("weight > 1"), "repeated-tracks")
    quantiles = small_domain_quantiles(
        value_counts(repeated_tracks, "weight", group_keys),
        {"q1": 0.25, "q3": 0.75, "top": 1.0},
        group_keys,
    )
    fences = quantiles.select(
        *group_keys,
        (col("q3") + (col("q3") - col("q1")) * 1.5).alias("fence"),
        col("top").cast("long").alias("max_weight"),
    )
    return salted_join(repeated_tracks, fences, group_keys).filter("weight > fence")
