"""Track duplication over time, by month added."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, when

from trackloom.entries import entry_counts
from trackloom.functions.dates import truncate_to_month
from trackloom.functions.numbers import rounded_ratio
from trackloom.weights.favorites import track_weights


def monthly_duplication(entries: DataFrame) -> DataFrame:
    """Return entries per distinct track by playlist and month. Undated entries get a null month."""
    ratio = rounded_ratio(col("entries"), col("unique_tracks"), 2)
    return (
        entries.groupBy("playlist_source", truncate_to_month("added_at").alias("month"))
        .agg(*entry_counts())
        .withColumn("duplication_ratio", ratio)
    )


def duplication_cutoff(entries: DataFrame) -> DataFrame:
    """Return each playlist's last month with repeats and the next month with any entries."""
    month = col("month")
    repeat_month = when(col("entries") > col("unique_tracks"), month)
    playlist_window = Window.partitionBy("playlist_source")
    return (
        monthly_duplication(entries)
        .withColumn("last_repeat_month", F.max(repeat_month).over(playlist_window))
        .groupBy("playlist_source", "last_repeat_month")
        .agg(F.min(when(month > col("last_repeat_month"), month)).alias("cutoff_month"))
    )


def weight_vs_first_added(entries: DataFrame) -> DataFrame:
    """Aggregate track weights by the month in which each track was first added to its playlist."""
    return (
        track_weights(entries, keys=["playlist_source", "id"])
        .filter(col("first_added").isNotNull())
        .groupBy(truncate_to_month("first_added").alias("first_month"))
        .agg(
            count("*").alias("track_count"),
            count_if(col("weight") > 1).alias("repeated_tracks"),
            avg("weight").alias("avg_weight"),
            F.max("weight").alias("max_weight"),
        )
        .orderBy("first_month")
    )
