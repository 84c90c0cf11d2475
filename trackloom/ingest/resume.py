"""Resume an interrupted load from its snapshots and the pages landed since.

A complete snapshot is the only source for its playlist, even if newer pages exist. A partial
snapshot covers the positions below its resume offset, and pages cover the rest.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, least, lit, when

from trackloom.ingest import pages
from trackloom.operators.gaps import first_gap
from trackloom.operators.skew import salted_join
from trackloom.sources.schemas import ITEM_COLUMNS


def resumed_states(
    manifest: DataFrame, snapshot_headers: DataFrame, page_headers: DataFrame
) -> DataFrame:
    """Return whether each manifest playlist is ``complete``, and the ``next_offset`` to fetch.

    ``pages_from`` is the first position read from pages, or null if the snapshot is complete.
    """
    snapshots = snapshot_headers.withColumnRenamed("state", "snapshot")
    snapshot_spans = snapshots.filter("resume_offset > 0").select(
        "playlist_id",
        lit(0).alias("start"),
        least("item_count", "resume_offset").alias("stop"),
    )
    gaps = first_gap(
        pages.page_spans(page_headers).union(snapshot_spans), "playlist_id"
    )

    is_snapshot_complete = col("snapshot").eqNullSafe("complete")
    # Pages are ignored below the resume offset, so they cannot backfill a gap in the snapshot.
    has_snapshot_gap = col("item_count") < col("resume_offset")
    next_offset = when(
        is_snapshot_complete | has_snapshot_gap, col("item_count")
    ).otherwise(col("first_gap"))
    state = when(is_snapshot_complete, "whole").otherwise(pages.fetch_state())
    return (
        manifest.join(snapshots, "playlist_id", "left")
        .join(pages.reported_totals(page_headers), "playlist_id", "left")
        .join(gaps, "playlist_id", "left")
        .withColumn("next_offset", coalesce(next_offset, lit(0)))
        .select(
            "playlist_id",
            state.alias("state"),
            (state == "whole").alias("complete"),
            "total",
            "next_offset",
            "snapshot",
            when(~is_snapshot_complete, coalesce("resume_offset", lit(0))).alias(
                "pages_from"
            ),
        )
    )


def resumed_entries(
    snapshot_items: DataFrame, page_items: DataFrame, states: DataFrame
) -> DataFrame:
    """Return the entries of complete playlists, each with its ``origin`` (snapshot or page)."""
    columns = ["playlist_id", "position", *ITEM_COLUMNS]
    candidates = snapshot_items.select(*columns, lit("snapshot").alias("origin")).union(
        pages.get_current_items(page_items).select(*columns, lit("page"))
    )
    complete_playlists = states.filter("complete").select("playlist_id", "pages_from")
    item_keys = snapshot_items.select("playlist_id").union(
        page_items.select("playlist_id")
    )
    expected_origin = when(col("position") >= col("pages_from"), "page").otherwise(
        "snapshot"
    )
    matched_items = salted_join(
        candidates, complete_playlists, ["playlist_id"], census=item_keys
    )
    return pages.to_entries(
        matched_items.filter(col("origin") == expected_origin), "origin"
    )
