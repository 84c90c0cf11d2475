"""Histograms of track popularity and duration. Each track counts once per distinct value."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, broadcast, col, desc, lit

from trackloom.functions.durations import MS_PER_MINUTE
from trackloom.functions.numbers import weighted_mean
from trackloom.functions.ordering import min_struct
from trackloom.operators.histograms import histogram
from trackloom.operators.ranking import top_k
from trackloom.operators.quantiles import value_counts


def popularity_histogram(entries: DataFrame, bins: int = 50) -> DataFrame:
    """Count tracks per popularity bin between the minimum and maximum, with the overall mean."""
    counts = value_counts(entries.select("id", "popularity").distinct(), "popularity")
    return histogram(counts, "value", bins, weight="occurrences").withColumn(
        "mean", _mean_from_counts(counts)
    )


def duration_histogram(
    entries: DataFrame, bins: int = 60, max_minutes: int = 10
) -> DataFrame:
    """Count tracks per duration bin, in minutes.

    Tracks longer than ``max_minutes`` are excluded from the bins but included in the mean.
    """
    durations = (
        entries.filter(col("duration_ms") > 0).select("id", "duration_ms").distinct()
    )
    counts = value_counts(durations, "duration_ms")
    bounds = (0, max_minutes * MS_PER_MINUTE)
    return histogram(
        counts, "value", bins, weight="occurrences", bounds=bounds
    ).withColumns(
        {
            "lo": col("lo") / MS_PER_MINUTE,
            "hi": col("hi") / MS_PER_MINUTE,
            "mean": _mean_from_counts(counts) / MS_PER_MINUTE,
        }
    )


def _mean_from_counts(counts: DataFrame) -> Column:
    return counts.agg(weighted_mean("value", "occurrences")).scalar()


def duration_extremes(entries: DataFrame, k: int = 20) -> DataFrame:
    """Return the ``k`` shortest tracks by minimum duration and the ``k`` longest by maximum."""
    with_duration = entries.filter(col("duration_ms") > 0)
    duration_ranges = with_duration.groupBy("id").agg(
        F.min("duration_ms").alias("shortest"), F.max("duration_ms").alias("longest")
    )
    shortest, longest = (
        top_k(duration_ranges, [order, col("id")], k).select(
            lit(extreme), "ordinal", "id", extreme
        )
        for extreme, order in (
            ("shortest", asc("shortest")),
            ("longest", desc("longest")),
        )
    )
    ranked = shortest.union(longest).toDF("extreme", "ordinal", "id", "duration_ms")
    # Look up names for only the 2 * k ranked tracks, to avoid shuffling every track's name.
    return (
        with_duration.join(broadcast(ranked), ["id", "duration_ms"])
        .groupBy(ranked.columns)
        .agg(min_struct("name", "artist").alias("least"))
        .select("extreme", "ordinal", "id", "least.name", "least.artist", "duration_ms")
        .orderBy(desc("extreme"), "ordinal")
    )
