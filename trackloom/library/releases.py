"""Statistics by release year and decade. A track dated in multiple periods counts in each."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, count_distinct, desc, when

from trackloom.entries import entry_weight
from trackloom.functions.dates import release_decade, release_year, raw_release_year
from trackloom.functions.durations import MS_PER_MINUTE
from trackloom.functions.numbers import floor_div, rounded_mean, total
from trackloom.operators.quantiles import exact_quantiles, value_counts


def release_years(entries: DataFrame, bar_width: int = 30) -> DataFrame:
    """Count distinct tracks per unvalidated release year, with bars scaled to the largest count."""
    year_counts = (
        entries.filter(col("release_date").isNotNull())
        .groupBy(raw_release_year().alias("year"))
        .agg(count_distinct("id").alias("track_count"))
    )
    max_count = year_counts.agg(F.max("track_count")).scalar()
    bar_len = floor_div(col("track_count") * bar_width, max_count)
    return year_counts.withColumn("bar_len", bar_len.cast("int")).orderBy(desc("year"))


def release_years_since(entries: DataFrame, first_year: int = 1990) -> DataFrame:
    """Count distinct tracks per valid release year from ``first_year`` onward."""
    return (
        entries.withColumn("year", release_year())
        .filter(col("year") >= first_year)
        .groupBy("year")
        .agg(count_distinct("id").alias("tracks"))
        .orderBy("year")
    )


def yearly_trend(entries: DataFrame) -> DataFrame:
    """Compute entry count, mean popularity and mean duration in minutes per valid release year."""
    return (
        entries.withColumn("year", release_year())
        .filter(col("year").isNotNull())
        .groupBy("year")
        .agg(
            count("*").alias("tracks"),
            avg("popularity").alias("avg_pop"),
            (avg("duration_ms") / MS_PER_MINUTE).alias("avg_minutes"),
        )
        .orderBy("year")
    )


def decade_profile(entries: DataFrame) -> DataFrame:
    """Count tracks and entries per decade, averaging popularity and duration over entries."""
    weight = entry_weight(entries)
    return (
        _with_decade(entries)
        .groupBy("decade")
        .agg(
            count_distinct("id").alias("unique_tracks"),
            F.sum(weight).alias("total_occurrences"),
            rounded_mean("popularity", 2, weight=weight).alias("avg_popularity"),
            rounded_mean("duration_ms", 2, MS_PER_MINUTE, weight).alias(
                "avg_duration_min"
            ),
        )
        .orderBy("decade")
    )


def duration_by_decade(entries: DataFrame) -> DataFrame:
    """Compute box plot statistics of duration in minutes per release decade, with exact quartiles.

    Whiskers extend to the most extreme durations within 1.5 interquartile ranges of the box.
    """
    duration_counts = value_counts(_with_decade(entries), "duration_ms", ["decade"])
    quartiles = exact_quantiles(
        duration_counts, {"q1": 0.25, "median": 0.5, "q3": 0.75}, ["decade"]
    )
    iqr_margin = (col("q3") - col("q1")) * 1.5
    is_inlier = col("value").between(col("q1") - iqr_margin, col("q3") + iqr_margin)
    stats_ms = {
        "q1": F.max("q1"),
        "median": F.max("median"),
        "q3": F.max("q3"),
        "whisker_lo": F.min(when(is_inlier, col("value"))),
        "whisker_hi": F.max(when(is_inlier, col("value"))),
    }
    # Safe to broadcast: four-digit years give at most 1,000 decades.
    return (
        duration_counts.join(broadcast(quartiles), "decade")
        .groupBy("decade")
        .agg(
            F.sum("occurrences").alias("entries"),
            *((ms / MS_PER_MINUTE).alias(name) for name, ms in stats_ms.items()),
            total(when(~is_inlier, col("occurrences"))).alias("outliers"),
        )
        .orderBy("decade")
    )


def _with_decade(entries: DataFrame) -> DataFrame:
    return entries.withColumn("decade", release_decade()).filter(
        col("decade").isNotNull()
    )
