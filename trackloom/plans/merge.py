"""Jobs that merge playlists without modifying the input entries.

An output folder holds a single merge: its ``settings`` and ``plan``, the target playlists
(``parts``), the ``batches`` of URIs to send to them, and the ``progress`` checkpoints. Rerunning a
job on the same folder resumes that merge.
"""

import logging
import math
from datetime import date, datetime, timezone
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from trackloom.concurrency import run_concurrently
from trackloom.defaults import FIRST_PLAYLIST, PART_SIZE, SECOND_PLAYLIST
from trackloom.functions.dates import timestamp_literal
from trackloom.merge import dedup, delivery, owners, parts, preview
from trackloom.operators.numbering import NumberedRows, number_ranges
from trackloom.sources import files, schemas
from trackloom.sources.exports import ExportFolder
from trackloom.sources.formats import JSON_LINES
from trackloom.sources.readers import read_entries, read_records
from trackloom.sources.scratch import materialize
from trackloom.sources.tables import OutputFolder, Table

log = logging.getLogger(__name__)

# Parts delivered and checkpointed per step. This bounds the work lost if a run is interrupted.
PARTS_PER_STEP = 10_000

# A plan is saved as sorted range partitions, from which ordinals, parts and batches are derived.
PLAN_SCHEMA = (
    "id STRING, name STRING, artist STRING, weight BIGINT, _range INT, _index BIGINT"
)


class MergeRequest(NamedTuple):
    """Requested merge settings. ``inputs`` holds the input fingerprints. None means unspecified."""

    inputs: list[str] | None
    name: str | None
    run_date: date | None
    part_size: int
    description: str | None = None
    public: bool | None = None

    def given(self) -> dict[str, Any]:
        """Return the specified settings as JSON-serializable values."""
        values = self._replace(
            run_date=self.run_date and self.run_date.isoformat()
        )._asdict()
        return {name: value for name, value in values.items() if value is not None}


class MergePlan(NamedTuple):
    """A merged library and its settings. ``unsaved`` holds its sorted rows until they are saved."""

    library: NumberedRows
    settings: dict[str, Any]
    unsaved: DataFrame | None = None

    @property
    def tracks(self) -> DataFrame:
        """One row per track, with its part, batch and URI."""
        return parts.split_into_parts(
            self.library, self.settings["name"], self.settings["part_size"]
        )

    @property
    def parts(self) -> DataFrame:
        """One row per playlist to create."""
        return parts.build_target_playlists(
            self.tracks, self.settings["description"], self.settings["public"]
        )

    @property
    def part_count(self) -> int:
        """The number of target playlists needed to hold the library."""
        return math.ceil(self.library.total / self.settings["part_size"])


class MergeResult(NamedTuple):
    """A merge plan with one row per track, and the target playlist for each part."""

    plan: DataFrame
    parts: DataFrame


class DeliveryResult(NamedTuple):
    """The batches written by a run and the resulting progress checkpoints."""

    batches: DataFrame
    progress: DataFrame


class OwnerMergeResult(NamedTuple):
    """The tables written by ``merge_per_owner``."""

    libraries: DataFrame
    unowned_playlists: DataFrame


def merge_library(
    spark: SparkSession,
    entries: str,
    output: str,
    *,
    name: str | None = None,
    description: str | None = None,
    public: bool = False,
    run_date: date | None = None,
    go_ahead: bool = False,
    part_size: int = PART_SIZE,
) -> MergeResult:
    """Merge all playlists into one sorted, deduplicated list, split into parts and batches.

    The merge size is logged before any batch is written. Nothing is written to ``output`` unless
    ``go_ahead`` is set. By default, playlists are private and their name and description use the
    run date, which defaults to today. A folder with a completed merge rejects different entries or
    settings.
    """
    folder = OutputFolder(spark, output)
    entries_df = read_entries(spark, entries)
    request = MergeRequest(
        [files.compute_fingerprint(spark, entries)],
        name,
        run_date,
        part_size,
        description,
        public,
    )
    plan = get_or_create_plan(folder, entries_df, request, save=go_ahead)
    log_plan_summary(plan)
    if go_ahead:
        deliver_pending_batches(folder, plan)
    return MergeResult(plan.tracks, plan.parts)


def resume_merge_delivery(
    spark: SparkSession,
    entries: str,
    progress: str,
    output: str,
    *,
    name: str | None = None,
    run_date: date | None = None,
    part_size: int = PART_SIZE,
) -> DeliveryResult:
    """Write only the batches still pending according to the target playlists' checkpoints."""
    folder = OutputFolder(spark, output)
    checkpoints = read_records(spark, progress, schemas.PROGRESS_NOTES)
    entries_df = read_entries(spark, entries)
    request = MergeRequest(
        [files.compute_fingerprint(spark, entries)], name, run_date, part_size
    )
    plan = get_or_create_plan(folder, entries_df, request, save=True)
    log_plan_summary(plan)
    return deliver_pending_batches(folder, plan, checkpoints)


def load_saved_plan(folder: OutputFolder) -> MergePlan | None:
    """Return the merge plan saved in the folder, or None if there is none."""
    table = folder.table("plan", PLAN_SCHEMA)
    if not table.exists():
        return None
    return MergePlan(number_ranges(table.read()), folder.note("settings").read())


def get_or_create_plan(
    folder: OutputFolder, entries: DataFrame, request: MergeRequest, *, save: bool
) -> MergePlan:
    """Return the merge plan saved in the folder, or create a new one.

    A resumed run must reuse the saved plan, because new entries would shift all later positions.
    Once the merge is complete, a different request raises ``FileExistsError`` rather than
    returning a stale plan.
    """
    if plan := load_saved_plan(folder):
        changed_keys = [
            k for k, value in request.given().items() if plan.settings.get(k) != value
        ]
        if changed_keys and _count_completed_parts(folder) >= plan.part_count:
            raise FileExistsError(
                f"{folder.location} holds a finished merge with other {', '.join(changed_keys)}; "
                "merge into a new folder, or update this one"
            )
        log.log(
            logging.WARNING if changed_keys else logging.INFO,
            "Continuing with the saved plan",
        )
        return plan

    run_date = request.run_date or datetime.now(timezone.utc).date()
    settings = {
        "name": parts.default_name(run_date),
        "description": parts.default_description(run_date),
        "public": False,
        **request._replace(run_date=run_date).given(),
    }
    library = parts.build_sorted_library(entries)
    if save:
        return MergePlan(number_ranges(_save_plan(folder, library, settings)), settings)
    library = materialize(library, "library")
    return MergePlan(number_ranges(library), settings, unsaved=library)


def log_plan_summary(plan: MergePlan) -> None:
    """Log the plan's track and part counts."""
    log.info(
        "The merged library has %d tracks in %d part(s)",
        plan.library.total,
        plan.part_count,
    )


def deliver_pending_batches(
    folder: OutputFolder, plan: MergePlan, checkpoints: DataFrame | None = None
) -> DeliveryResult:
    """Write the batches not yet recorded in the folder or in ``checkpoints``, in part order."""
    if plan.unsaved is not None:
        _save_plan(folder, plan.unsaved, plan.settings)
    if not folder.table("parts").exists():
        folder.table("parts").replace(plan.parts)
    batch_table = folder.table("batches", delivery.BATCHES_SCHEMA)
    checkpoint_table = folder.table("progress", schemas.PROGRESS_NOTES)
    existing_checkpoints = checkpoint_table.read_or_empty()
    existing_batches = batch_table.read_or_empty()
    all_checkpoints = (
        existing_checkpoints
        if checkpoints is None
        else existing_checkpoints.unionByName(checkpoints)
    )
    progress = delivery.compute_part_progress(all_checkpoints, existing_batches)

    new_batches = [existing_batches.limit(0)]
    for first_part in range(
        _count_completed_parts(folder) + 1, plan.part_count + 1, PARTS_PER_STEP
    ):
        in_step = col("part_no").between(first_part, first_part + PARTS_PER_STEP - 1)
        step_tracks = plan.tracks.filter(in_step)
        step_progress = progress.filter(in_step)
        pending_batches = delivery.get_pending_batches(step_tracks, step_progress)
        new_batches.append(batch_table.append(pending_batches, folder_per="part_no"))
        checkpoint_table.append(
            delivery.build_completion_checkpoints(
                step_tracks, step_progress, timestamp_literal()
            )
        )
    return DeliveryResult(
        reduce(DataFrame.union, new_batches), checkpoint_table.read_or_empty()
    )


def dry_run_report(
    spark: SparkSession, entries: str, first: str, second: str, output: str
) -> DataFrame:
    """Write a JSON dry-run report for merging two playlists and return its metrics."""
    report = preview.dry_run_report(read_entries(spark, entries), first, second)
    saved_report = ExportFolder(spark, output, JSON_LINES).replace(
        report.withColumn("generated_at", timestamp_literal())
    )
    return preview.flatten_dry_run(saved_report)


def save_unique_tracks(
    spark: SparkSession,
    entries: str,
    output: str,
    *,
    first: str = FIRST_PLAYLIST,
    second: str = SECOND_PLAYLIST,
) -> DataFrame:
    """Write the deduplicated tracks, each with its date range and provenance."""
    unique_tracks = dedup.dedup_provenance(read_entries(spark, entries), first, second)
    return Table(spark, output).replace(unique_tracks)


def merge_per_owner(
    spark: SparkSession,
    entries: str,
    playlists: str,
    output: str,
    *,
    part_size: int = PART_SIZE,
) -> OwnerMergeResult:
    """Write a merged library for each owner and list the playlists with no owner."""
    folder = OutputFolder(spark, output)
    entries_df = read_entries(spark, entries)
    playlists_df = read_records(spark, playlists, schemas.PLAYLISTS)
    unowned = owners.unowned_playlists(entries_df, playlists_df)
    return OwnerMergeResult(
        *run_concurrently(
            spark,
            lambda: folder.table("libraries").replace(
                owners.merge_per_owner(entries_df, playlists_df, part_size)
            ),
            lambda: folder.table("unowned_playlists").replace(unowned),
        )
    )


def _save_plan(
    folder: OutputFolder, library: DataFrame, settings: dict[str, Any]
) -> DataFrame:
    folder.note("settings").write(**settings)
    return folder.table("plan").replace(library)


def _count_completed_parts(folder: OutputFolder) -> int:
    """Return the highest part number checkpointed in the folder, or 0 if there is none.

    Checkpoints are written in order, so all parts up to that number are complete.
    """
    checkpoint_table = folder.table("progress", schemas.PROGRESS_NOTES)
    return (
        (checkpoint_table.read().agg(F.max("target_no")).first()[0] or 0)
        if checkpoint_table.exists()
        else 0
    )
