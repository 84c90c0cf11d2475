"""Library-wide audio feature statistics.

The sentinels for an undetected tempo (0) or key (-1) are treated as ordinary values.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    ceil,
    col,
    count,
    get,
    greatest,
    least,
    lit,
    when,
)

from trackloom.entries import aggregate_weights
from trackloom.functions.bands import band_label
from trackloom.functions.numbers import percentage, round_half_up, total, weighted_mean
from trackloom.functions.ordering import descending_sort_keys
from trackloom.operators.histograms import histogram
from trackloom.operators.quantiles import exact_quantiles, value_counts
from trackloom.sources.scratch import materialize

# Maps each band's label to its inclusive lower bound in BPM.
TEMPO_BANDS = {
    "Very Slow (<80 BPM)": float("-inf"),
    "Slow (80-99 BPM)": 80,
    "Moderate (100-119 BPM)": 100,
    "Upbeat (120-139 BPM)": 120,
    "Fast (140-159 BPM)": 140,
    "Very Fast (160+ BPM)": 160,
}

# Names of pitch classes 0 to 11.
KEY_NAMES = ["C", "C#", "D", "D#", "E", "F", "F#", "G", "G#", "A", "A#", "B"]

MAIN_MEASURES = (
    "tempo",
    "energy",
    "danceability",
    "valence",
    "acousticness",
    "instrumentalness",
)


def feature_summary(features: DataFrame) -> DataFrame:
    """Return one row of feature means and the tempo range, counting each track once."""
    measures = (*MAIN_MEASURES, "speechiness", "liveness")
    return features.agg(
        *(avg(measure).alias(f"avg_{measure}") for measure in measures),
        F.min("tempo").alias("min_tempo"),
        F.max("tempo").alias("max_tempo"),
        count("*").alias("tracks_with_features"),
    )


def feature_profile(entries: DataFrame, features: DataFrame) -> DataFrame:
    """Return one row of tempo, energy, mood and key statistics, weighted by entries per track."""
    weighted = aggregate_weights(entries, "id").join(
        features, col("id") == col("track_id")
    )
    tracks = materialize(
        weighted.select("weight", "key", "mode", *MAIN_MEASURES), "sound"
    )
    median_tempo = exact_quantiles(
        value_counts(tracks, "tempo", weight="weight"), {"median": 0.5}
    )
    key_counts = value_counts(tracks, "key", weight="weight")
    most_common_key = (
        key_counts.orderBy(*descending_sort_keys("occurrences", "value"))
        .limit(1)
        .select("value")
    )

    def rounded_mean(measure: str, decimals: int = 3) -> Column:
        return round_half_up(weighted_mean(measure, "weight"), decimals)

    def weighted_percent(condition: Column) -> Column:
        return percentage(total(when(condition, col("weight"))), F.sum("weight"))

    return tracks.agg(
        rounded_mean("tempo", 1).alias("avg_bpm"),
        median_tempo.scalar().alias("median_bpm"),
        F.min("tempo").alias("min_bpm"),
        F.max("tempo").alias("max_bpm"),
        rounded_mean("energy").alias("avg_energy"),
        weighted_percent(col("energy") > 0.7).alias("high_energy_percent"),
        rounded_mean("danceability").alias("avg_danceability"),
        weighted_percent(col("danceability") > 0.7).alias("danceable_percent"),
        rounded_mean("valence").alias("avg_valence"),
        weighted_percent(col("valence") > 0.6).alias("happy_percent"),
        weighted_percent(col("valence") < 0.4).alias("sad_percent"),
        rounded_mean("acousticness").alias("avg_acousticness"),
        weighted_percent(col("acousticness") > 0.7).alias("acoustic_percent"),
        rounded_mean("instrumentalness").alias("avg_instrumentalness"),
        weighted_percent(col("instrumentalness") > 0.5).alias("instrumental_percent"),
        most_common_key.scalar().alias("most_common_key"),
        weighted_percent(col("mode") == 1).alias("major_key_percent"),
    )


def tempo_bands(
    features: DataFrame, bands: Mapping[str, float] = TEMPO_BANDS
) -> DataFrame:
    """Return the count and percentage of tracks in each tempo band."""
    category = band_label(col("tempo"), bands).alias("tempo_category")
    band_order = array_position(
        lit(sorted(bands, key=bands.get)), col("tempo_category")
    )
    return _category_shares(
        features.filter(col("tempo").isNotNull()), category
    ).orderBy(band_order)


def tempo_histogram(features: DataFrame, bins: int = 40) -> DataFrame:
    """Count tracks per tempo bin, from the minimum to the maximum tempo."""
    return histogram(features, "tempo", bins)


def mood_quadrants(features: DataFrame) -> DataFrame:
    """Return the track count, percentage and mean tempo of each energy/valence quadrant."""
    is_energetic = col("energy") > 0.5
    is_happy = col("valence") > 0.5
    quadrant = (
        when(is_energetic & is_happy, "Happy & Energetic")
        .when(is_energetic, "Angry & Intense")
        .when(is_happy, "Chill & Happy")
        .otherwise("Sad & Calm")
    )
    moods = _category_shares(
        features.filter(col("energy").isNotNull() & col("valence").isNotNull()),
        quadrant.alias("mood_quadrant"),
        round_half_up(avg("tempo"), 1).alias("avg_bpm"),
    ).orderBy(*descending_sort_keys("track_count", "mood_quadrant"))
    return moods.select("mood_quadrant", "track_count", "percentage", "avg_bpm")


def mood_map(features: DataFrame, bins: int = 20) -> DataFrame:
    """Return the track count and mean tempo per energy/valence grid cell, including empty cells.

    A value on a bin boundary falls in the lower bin, as 0.5 does in ``mood_quadrants``.
    """

    def bin_index(measure: str) -> Column:
        bin_number = least(greatest(ceil(col(measure) * bins), lit(1)), lit(bins))
        return (bin_number - 1).cast("int").alias(f"{measure}_bin")

    bin_stats = (
        features.filter(col("energy").isNotNull() & col("valence").isNotNull())
        .groupBy(bin_index("energy"), bin_index("valence"))
        .agg(count("*").alias("track_count"), avg("tempo").alias("avg_bpm"))
    )
    grid = features.sparkSession.range(bins * bins, numPartitions=1).selectExpr(
        f"int(id div {bins}) AS energy_bin", f"int(id % {bins}) AS valence_bin"
    )
    return (
        grid.join(bin_stats, grid.columns, "left")
        .fillna({"track_count": 0})
        .orderBy(grid.columns)
    )


def key_distribution(features: DataFrame) -> DataFrame:
    """Return the count and percentage of tracks per musical key. Only keys 0 to 11 are named."""
    key_counts = _category_shares(features.filter(col("key").isNotNull()), col("key"))
    key_name = get(lit(KEY_NAMES), col("key")).alias("key_name")
    return key_counts.select("key", key_name, "track_count", "percentage").orderBy(
        "key"
    )


def _category_shares(
    features: DataFrame, category: Column, *aggregates: Column
) -> DataFrame:
    """Compute track counts and percentages for a low-cardinality category.

    The unpartitioned window processes only one row per category.
    """
    counts = features.groupBy(category).agg(
        count("*").alias("track_count"), *aggregates
    )
    total_tracks = F.sum("track_count").over(Window.partitionBy())
    return counts.withColumn("percentage", percentage(col("track_count"), total_tracks))
