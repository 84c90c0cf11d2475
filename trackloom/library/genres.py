"""Genre metrics. The service reports genres per artist, so an entry inherits its first artist's."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, explode

from trackloom.functions.ordering import descending_sort_keys
from trackloom.operators.ranking import first_per_key
from trackloom.operators.skew import salted_join


def genre_counts(entries: DataFrame, artist_genres: DataFrame) -> DataFrame:
    """Count entries, distinct tracks and artists per genre.

    An entry with multiple genres is counted in full in each.
    """
    return (
        _count_entries_by_genre(entries, artist_genres, "id")
        .groupBy("genre")
        .agg(
            F.sum("entries").alias("entries"),
            count_distinct("id").alias("unique_tracks"),
            count_distinct("artist_id").alias("artists"),
        )
    )


def top_genres(entries: DataFrame, artist_genres: DataFrame) -> DataFrame:
    """Return the genre with the most entries per playlist, omitting playlists without genres."""
    counts = (
        _count_entries_by_genre(entries, artist_genres, "playlist_source")
        .groupBy("playlist_source", col("genre").alias("top_genre"))
        .agg(F.sum("entries").alias("top_genre_entries"))
    )
    sort_keys = descending_sort_keys("top_genre_entries", "top_genre")
    return first_per_key(counts, ["playlist_source"], sort_keys)


def distinct_artist_genres(artist_genres: DataFrame) -> DataFrame:
    """Return ``(artist_id, genre)`` pairs, deduplicated across repeated artist lookups."""
    pairs = artist_genres.select("artist_id", explode("genres").alias("genre"))
    return pairs.filter(col("genre").isNotNull()).distinct()


def _count_entries_by_genre(
    entries: DataFrame, artist_genres: DataFrame, key: str
) -> DataFrame:
    with_artist = entries.filter(col("artist_id").isNotNull())
    counts = with_artist.groupBy("artist_id", key).agg(count("*").alias("entries"))
    return salted_join(
        counts, distinct_artist_genres(artist_genres), ["artist_id"], census=entries
    )
