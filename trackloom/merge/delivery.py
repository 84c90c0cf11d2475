"""Batched delivery of a merge plan, with checkpoints that track each part's progress.

Checkpoints form an unordered log. A part is complete if any of its checkpoints marks it complete;
otherwise its delivered track count is the maximum across its checkpoints.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    sort_array,
    struct,
    when,
)

from trackloom.defaults import BATCH_SIZE
from trackloom.functions.numbers import floor_div

BATCHES_SCHEMA = (
    "part_no BIGINT, batch_no INT, first_pos INT, track_count INT, uris ARRAY<STRING>"
)


def compute_part_progress(
    checkpoints: DataFrame, written_batches: DataFrame
) -> DataFrame:
    """Return ``tracks_added``, ``complete`` and ``playlist_id`` for each started part.

    Written batches count as delivered even if the run stopped before checkpointing them.
    """
    batch_progress = written_batches.select(
        col("part_no").alias("target_no"),
        (col("first_pos") + col("track_count")).alias("tracks_added"),
    )
    return (
        checkpoints.unionByName(batch_progress, allowMissingColumns=True)
        .groupBy(col("target_no").alias("part_no"))
        .agg(
            F.max("tracks_added").alias("tracks_added"),
            bool_or("complete").alias("complete"),
            F.max(struct("saved_at", "playlist_id"))["playlist_id"].alias(
                "playlist_id"
            ),
        )
    )


def get_pending_batches(
    plan: DataFrame, progress: DataFrame, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Return each part's undelivered URIs in order, in batches numbered from its resume position."""
    pending_offset = col("pos_in_part") - coalesce("tracks_added", lit(0))
    pending = (
        plan.join(progress, "part_no", "left")
        .filter(~col("complete").eqNullSafe(True) & (pending_offset >= 0))
        .withColumn("batch_no", floor_div(pending_offset, batch_size).cast("int"))
    )
    return plan_batches(pending)


def plan_batches(plan: DataFrame) -> DataFrame:
    """Collect a plan's URIs in order, one row per batch. A part's batches share one partition."""
    sorted_tracks = sort_array(collect_list(struct("pos_in_part", "uri")))
    return (
        plan.repartition("part_no")
        .groupBy("part_no", "batch_no")
        .agg(
            F.min("pos_in_part").alias("first_pos"),
            count("*").cast("int").alias("track_count"),
            sorted_tracks["uri"].alias("uris"),
        )
    )


def build_completion_checkpoints(
    plan: DataFrame, progress: DataFrame, saved_at: Column
) -> DataFrame:
    """Build checkpoints marking every part complete, to save once its pending batches are written.

    A part keeps the playlist id from its earlier checkpoints. A new part uses its name as the id.
    """
    parts = plan.groupBy("part_no", "part_name").count()
    tracks_added = when(col("complete"), col("tracks_added")).otherwise(col("count"))
    return parts.join(progress, "part_no", "left").select(
        col("part_no").alias("target_no"),
        coalesce("playlist_id", "part_name").alias("playlist_id"),
        tracks_added.alias("tracks_added"),
        lit(True).alias("complete"),
        lit(None).cast("string").alias("error"),
        saved_at.alias("saved_at"),
    )
