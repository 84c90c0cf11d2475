"""Per-owner merges for all accounts at once. Playlists without a known owner are excluded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    when,
)

from trackloom.defaults import PART_SIZE
from trackloom.entries import TRACK_LISTING_COLUMNS
from trackloom.functions.numbers import ceil_div
from trackloom.functions.sketches import distinct_sketch
from trackloom.merge.dedup import merged_tracks
from trackloom.merge.parts import library_order, part_number
from trackloom.operators.numbering import with_ordinal_per_key
from trackloom.operators.skew import salted_join


def merge_per_owner(
    entries: DataFrame, playlists: DataFrame, part_size: int = PART_SIZE
) -> DataFrame:
    """Merge each owner's playlists into one sorted, deduplicated library, split into parts."""
    tracks = entries.select("playlist_source", *TRACK_LISTING_COLUMNS, "added_at")
    tracks_with_owner = salted_join(
        tracks, _get_playlist_owners(playlists), ["playlist_source"]
    )
    merged = merged_tracks(tracks_with_owner, "owner_id").select(
        "owner_id", *TRACK_LISTING_COLUMNS, "weight"
    )
    numbered = with_ordinal_per_key(merged, ["owner_id"], library_order())
    return numbered.withColumn("part_no", part_number(part_size))


def unowned_playlists(entries: DataFrame, playlists: DataFrame) -> DataFrame:
    """Return the playlists excluded from per-owner merges, with their entry count and the reason."""
    playlist_owners = playlists.select("playlist_id", "owner_id")
    reason = when(col("playlist_id").isNull(), "unknown_playlist").otherwise("no_owner")
    return (
        entries.groupBy("playlist_source")
        .agg(count("*").alias("entries"))
        .join(playlist_owners, col("playlist_source") == col("playlist_id"), "left")
        .filter(col("owner_id").isNull())
        .select("playlist_source", "entries", reason.alias("reason"))
    )


def approx_merge_sizes(
    entries: DataFrame, playlists: DataFrame, part_size: int = PART_SIZE
) -> DataFrame:
    """Estimate the track and part counts that ``merge_per_owner`` would produce for each owner.

    Entries are reduced to one HyperLogLog sketch per playlist before any shuffle or join.
    """
    estimate = hll_sketch_estimate(hll_union_agg("ids"))
    owners = (
        entries.groupBy("playlist_source")
        .agg(count("*").alias("entries"), distinct_sketch("id").alias("ids"))
        .join(_get_playlist_owners(playlists), "playlist_source")
        .groupBy("owner_id")
        .agg(
            count("*").alias("playlist_count"),
            F.sum("entries").alias("entries"),
            least(estimate, F.sum("entries")).alias("unique_tracks"),
        )
    )
    return owners.withColumns(
        {
            "duplicates": col("entries") - col("unique_tracks"),
            "part_count": ceil_div(col("unique_tracks"), part_size),
        }
    )


def _get_playlist_owners(playlists: DataFrame) -> DataFrame:
    owned_playlists = playlists.filter(col("owner_id").isNotNull())
    return owned_playlists.select(
        col("playlist_id").alias("playlist_source"), "owner_id"
    )
