"""Entry search and lookup. Values are bound as literals, so quotes need no escaping."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from trackloom.functions.dates import raw_release_year
from trackloom.functions.durations import format_duration
from trackloom.functions.links import artist_url, track_uri, track_url
from trackloom.functions.ordering import ascending
from trackloom.functions.text import contains_term
from trackloom.operators.ranking import top_k


def search_tracks(entries: DataFrame, term: str, k: int = 50) -> DataFrame:
    """Return the first ``k`` tracks, by artist and name, whose name or artist contains the term.

    Matching is case-insensitive. ``%`` matches any string and ``_`` matches any single character.
    """
    matches = (
        entries.filter(contains_term("name", term) | contains_term("artist", term))
        .select(
            "name",
            "artist",
            "album",
            raw_release_year().alias("year"),
            track_url().alias("url"),
        )
        .distinct()
    )
    return top_k(matches, ascending("artist", "name", "album", "year", "url"), k)


def lookup_tracks(
    entries: DataFrame,
    *,
    ids: str | Iterable[str] | None = None,
    popularity_above: int | None = None,
) -> DataFrame:
    """Return the id, name and artist of entries matching all given filters, keeping duplicates."""
    if ids is not None:
        entries = entries.filter(
            col("id").isin([ids] if isinstance(ids, str) else list(ids))
        )
    if popularity_above is not None:
        entries = entries.filter(col("popularity") > popularity_above)
    return entries.select("id", "name", "artist")


def track_listing(tracks: DataFrame) -> DataFrame:
    """Select display columns for tracks or entries, including formatted duration, URLs and URI."""
    return tracks.select(
        "id",
        "name",
        "artist",
        "album",
        format_duration(col("duration_ms")).alias("length"),
        track_url().alias("track_url"),
        artist_url().alias("artist_url"),
        track_uri().alias("uri"),
    )
