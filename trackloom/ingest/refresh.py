"""Per-playlist change reports for replacing or appending rows in a stored entry table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from trackloom.operators.skew import salted_join


def replacement_report(
    existing: DataFrame, incoming: DataFrame, playlists: DataFrame
) -> DataFrame:
    """Report the per-playlist changes from replacing the rows of ``playlists`` with ``incoming``.

    Only the replaced playlists are compared track by track. The others are just counted.
    """
    replaced_entries = salted_join(
        existing.select("playlist_source", "id"), playlists, ["playlist_source"]
    )
    reloaded = (
        playlists.join(
            _compare_entries(replaced_entries, incoming), "playlist_source", "left"
        )
        .fillna(0)
        .select(
            "playlist_source",
            when(col("entries_before") > 0, "replaced")
            .otherwise("added")
            .alias("outcome"),
            "entries_before",
            col("fresh_entries").alias("entries"),
            col("only_fresh").alias("ids_added"),
            col("only_stored").alias("ids_removed"),
        )
    )
    unchanged = (
        existing.groupBy("playlist_source")
        .count()
        .join(playlists, "playlist_source", "left_anti")
    )
    return reloaded.union(
        unchanged.select(
            "playlist_source", lit("kept"), "count", "count", lit(0), lit(0)
        )
    )


def append_report(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Report per-playlist entry counts before and after an append, and distinct tracks after."""
    return _compare_entries(existing, incoming).select(
        "playlist_source",
        "entries_before",
        col("fresh_entries").alias("appended"),
        (col("entries_before") + col("fresh_entries")).alias("entries"),
        "unique_tracks",
    )


def _compare_entries(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    is_incoming = col("is_fresh")
    return (
        existing.select("playlist_source", "id", lit(False).alias("is_fresh"))
        .union(incoming.select("playlist_source", "id", lit(True)))
        .groupBy("playlist_source", "id")
        .agg(
            count_if(~is_incoming).alias("stored"), count_if(is_incoming).alias("fresh")
        )
        .groupBy("playlist_source")
        .agg(
            F.sum("stored").alias("entries_before"),
            F.sum("fresh").alias("fresh_entries"),
            count("*").alias("unique_tracks"),
            count_if(col("stored") == 0).alias("only_fresh"),
            count_if(col("fresh") == 0).alias("only_stored"),
        )
    )
