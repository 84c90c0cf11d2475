"""Incremental updates to a merged library that has already been delivered."""

import logging
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from trackloom.defaults import PART_SIZE
from trackloom.functions.dates import timestamp_literal
from trackloom.merge import delivery
from trackloom.merge.parts import library_order
from trackloom.operators.numbering import number_ranges, sort_into_ranges
from trackloom.plans.merge import PLAN_SCHEMA, MergeRequest, get_or_create_plan
from trackloom.sources import schemas
from trackloom.sources.readers import read_entries
from trackloom.sources.scratch import materialize
from trackloom.sources.tables import OutputFolder
from trackloom.streaming.items import append_new_items
from trackloom.streaming.weights import stream_track_weights

log = logging.getLogger(__name__)


class UpdateResult(NamedTuple):
    """The full updated library and the delivery batches for its new tracks."""

    tracks: DataFrame
    batches: DataFrame


def update_merged_library(
    spark: SparkSession,
    entries: str,
    raw_items: str,
    output: str,
    *,
    name: str | None = None,
    run_date: date | None = None,
    go_ahead: bool = False,
    part_size: int = PART_SIZE,
) -> UpdateResult:
    """Append new raw items, update the track weights and deliver any new tracks.

    ``entries`` is the source table of the delivered merge; its files are neither modified nor
    copied. ``output`` is that merge's folder, or a new folder to save its plan in. New tracks
    extend the plan, filling its last part first, and delivered tracks keep their positions. New
    tracks are saved to the plan and written to ``batches`` only if ``go_ahead`` is true.
    """
    folder = OutputFolder(spark, output)
    entry_table = folder.table("entries")
    if not entry_table.exists():
        entry_table.start_from(entries)
    request = MergeRequest(None, name, run_date, part_size)
    plan = get_or_create_plan(folder, read_entries(spark, entries), request, save=True)
    checkpoint_table = folder.table("progress", schemas.PROGRESS_NOTES)
    batch_table = folder.table("batches", delivery.BATCHES_SCHEMA)

    def get_progress() -> DataFrame:
        # Reset the flag, since a completed part can take more tracks when the library grows.
        checkpoints = checkpoint_table.read_or_empty().withColumn(
            "complete", lit(False)
        )
        return delivery.compute_part_progress(checkpoints, batch_table.read_or_empty())

    if not checkpoint_table.exists():
        checkpoint_table.append(
            delivery.build_completion_checkpoints(
                plan.tracks, get_progress(), timestamp_literal()
            )
        )

    append_new_items(spark, raw_items, output)
    weights = stream_track_weights(spark, entry_table.location, output)

    # The plan stores each track's weight as of the initial merge, which is 0 for new tracks.
    plan_table = folder.table("plan", PLAN_SCHEMA)
    new_tracks = weights.join(plan.tracks, "id", "left_anti").select(
        "id", "name", "artist", lit(0).cast("long").alias("weight")
    )
    new_plan_rows = sort_into_ranges(
        new_tracks, library_order(), first_range=plan.library.ranges
    )
    if go_ahead:
        plan_table.append(new_plan_rows)
    all_plan_rows = (
        plan_table.read()
        if go_ahead
        else plan_table.read().union(materialize(new_plan_rows, "unseen"))
    )
    previous_total = plan.library.total
    plan = plan._replace(library=number_ranges(all_plan_rows))
    log.info(
        "%d new track(s) follow the %d in the plan",
        plan.library.total - previous_total,
        previous_total,
    )

    progress = get_progress()
    pending_batches = delivery.get_pending_batches(plan.tracks, progress)
    if go_ahead:
        folder.table("parts").replace(plan.parts)
        pending_batches = batch_table.append(pending_batches, folder_per="part_no")
        completion_checkpoints = delivery.build_completion_checkpoints(
            plan.tracks, progress, timestamp_literal()
        )
        checkpoint_table.append(
            completion_checkpoints.join(
                checkpoint_table.read(), ["target_no", "tracks_added"], "left_anti"
            )
        )
    return UpdateResult(_with_current_weights(plan.tracks, weights), pending_batches)


def _with_current_weights(planned_tracks: DataFrame, weights: DataFrame) -> DataFrame:
    initial_weight = col("weight_at_first")
    return (
        planned_tracks.withColumnRenamed("weight", "weight_at_first")
        .join(weights.select("id", "weight"), "id")
        .select(
            "id",
            "name",
            "artist",
            (initial_weight == 0).alias("is_new"),
            "weight",
            (col("weight") - initial_weight).alias("appended"),
            "ordinal",
            "part_no",
            "pos_in_part",
        )
    )
