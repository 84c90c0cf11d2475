"""Artist rankings and concentration metrics. Entries with a null artist form one group."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, desc, lit

from trackloom.entries import entry_weight
from trackloom.functions.durations import MS_PER_MINUTE
from trackloom.functions.links import artist_url
from trackloom.functions.numbers import percentage, rounded_mean, total
from trackloom.functions.ordering import descending_sort_keys
from trackloom.operators.numbering import with_ordinal
from trackloom.operators.ranking import top_k


def artist_counts(entries: DataFrame, min_tracks: int = 2) -> DataFrame:
    """Rank all artists with at least ``min_tracks`` distinct tracks by descending track count."""
    artists = _artist_counts(entries).filter(col("unique_tracks") >= min_tracks)
    ranked = with_ordinal(
        artists, descending_sort_keys("unique_tracks", "artist", "artist_id")
    )
    return ranked.withColumn("url", artist_url())


def top_artists(entries: DataFrame, k: int = 20) -> DataFrame:
    """Return the ``k`` artists with the most distinct tracks."""
    top = top_k(
        _artist_counts(entries),
        descending_sort_keys("unique_tracks", "artist", "artist_id"),
        k,
    )
    return top.withColumn("url", artist_url())


def top_artists_by_volume(entries: DataFrame, k: int = 20) -> DataFrame:
    """Return the union of two top-``k`` artist name rankings: by distinct tracks and by entries."""
    artists = entries.groupBy("artist").agg(
        count_distinct("id").alias("tracks"),
        count("*").alias("entries"),
        avg("popularity").alias("avg_pop"),
    )

    def rank_by(metric: str) -> DataFrame:
        top = top_k(artists, descending_sort_keys(metric, "artist"), k)
        return top.select(lit(metric).alias("ranked_by"), "*")

    return rank_by("tracks").union(rank_by("entries"))


def top_artists_by_popularity(
    entries: DataFrame, k: int = 20, min_tracks: int = 10
) -> DataFrame:
    """Return the ``k`` most popular artist names with at least ``min_tracks`` tracks."""
    artists = entries.groupBy("artist").agg(
        count_distinct("id").alias("tracks"),
        rounded_mean("popularity", 1).alias("avg_popularity"),
        rounded_mean("duration_ms", 2, MS_PER_MINUTE).alias("avg_duration_min"),
    )
    eligible_artists = artists.filter(col("tracks") >= min_tracks)
    return top_k(eligible_artists, descending_sort_keys("avg_popularity", "artist"), k)


def artist_concentration(entries: DataFrame, k: int = 50) -> DataFrame:
    """Return the top ``k`` artist names by track count, with their cumulative share of all tracks.

    Tied artists share one percentage, which includes ties outside the top ``k``.
    """
    artists = _track_counts(entries, "artist")
    cumulative_window = Window.orderBy(desc("track_count"))
    track_sum = F.sum(col("track_count") * col("artists"))
    share = percentage(
        track_sum.over(cumulative_window), track_sum.over(Window.partitionBy()), 2
    )
    shares = _track_count_distribution(artists).select(
        "track_count", share.alias("cumulative_percent")
    )
    return (
        top_k(artists, descending_sort_keys("track_count", "artist"), k)
        .join(shares, "track_count")
        .select("ordinal", "artist", "track_count", "cumulative_percent")
        .orderBy("ordinal")
    )


def artist_gini(entries: DataFrame) -> DataFrame:
    """Compute the Gini coefficient of distinct tracks per artist id (0 if all counts are equal).

    Avoids a cross join: in the sum of pairwise differences, an artist's count is added once per
    artist with fewer tracks and subtracted once per artist with more.
    """
    with_artist = entries.filter(col("artist_id").isNotNull())
    cumulative_artists = F.sum("artists").over(Window.orderBy("track_count"))
    artists_below = cumulative_artists - col("artists")
    artists_above = F.sum("artists").over(Window.partitionBy()) - cumulative_artists
    distribution = _track_count_distribution(
        _track_counts(with_artist, "artist_id")
    ).select(
        "artists",
        (col("track_count") * col("artists")).alias("tracks"),
        (artists_below - artists_above).cast("decimal(18,0)").alias("lead"),
    )
    pairwise_diff_sum = F.sum(col("tracks") * col("lead")).cast("double")
    gini = pairwise_diff_sum / F.sum("artists") / F.sum("tracks")
    return distribution.agg(total("artists").alias("artists"), gini.alias("gini"))


def _artist_counts(entries: DataFrame) -> DataFrame:
    return entries.groupBy("artist", "artist_id").agg(
        count_distinct("id").alias("unique_tracks"),
        F.sum(entry_weight(entries)).alias("total_entries"),
    )


def _track_counts(entries: DataFrame, artist_column: str) -> DataFrame:
    return entries.groupBy(artist_column).agg(count_distinct("id").alias("track_count"))


def _track_count_distribution(track_counts: DataFrame) -> DataFrame:
    """Count the artists with each track count.

    The result is small enough for an unpartitioned window: counts that sum to n have fewer than
    sqrt(2n) distinct values.
    """
    return track_counts.groupBy("track_count").agg(count("*").alias("artists"))
