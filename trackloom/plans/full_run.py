"""End-to-end pipeline job: load, features, dry run and merge."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from trackloom.defaults import PART_SIZE
from trackloom.features.responses import features_for_entries
from trackloom.functions.dates import timestamp_literal
from trackloom.merge.preview import build_plan_report
from trackloom.plans.load import load_playlists
from trackloom.plans.merge import (
    MergeRequest,
    log_plan_summary,
    get_or_create_plan,
    deliver_pending_batches,
)
from trackloom.sources import files, schemas
from trackloom.sources.formats import JSON_LINES
from trackloom.sources.readers import get_corrupt_records, read_raw_records
from trackloom.sources.tables import OutputFolder


def full_merge_run(
    spark: SparkSession,
    manifest: str,
    pages: str,
    output: str,
    *,
    feature_batches: str | None = None,
    name: str | None = None,
    run_date: date | None = None,
    go_ahead: bool = False,
    part_size: int = PART_SIZE,
) -> DataFrame:
    """Build merged playlists from a manifest and raw pages, and return the merged tracks.

    The stages write to ``load``, ``features``, ``dry_run`` and ``merge`` under ``output``. Features
    are written only if ``feature_batches`` is given, and the merge only if ``go_ahead`` is set.
    Load and delivery progress is checkpointed, so the same call resumes an interrupted run, or
    executes the merge after its dry run has been reviewed. Changed inputs are reloaded if the
    merge has not started, and rejected once it is complete.
    """
    folder = OutputFolder(spark, output)
    merge_folder = OutputFolder(spark, folder.path("merge"))
    input_fingerprints = [
        files.compute_fingerprint(spark, location) for location in (manifest, pages)
    ]
    checkpoint = folder.note("load/stages")

    state = checkpoint.read()
    if not state or (
        state["loaded"] != input_fingerprints
        and not merge_folder.table("plan").exists()
    ):
        load_playlists(spark, manifest, pages, folder.path("load"))
        state = {"loaded": input_fingerprints, "answered": None}
        checkpoint.write(**state)
    entries = folder.table("load/entries", schemas.ENTRIES).read()

    feature_table = folder.table("features", schemas.FEATURES)
    batches_fingerprint = feature_batches and files.compute_fingerprint(
        spark, feature_batches
    )
    if batches_fingerprint and state["answered"] != batches_fingerprint:
        raw_batches = read_raw_records(spark, feature_batches, schemas.FEATURE_BATCHES)
        feature_table.replace(features_for_entries(raw_batches, entries))
        folder.table("damaged_batches").replace(get_corrupt_records(raw_batches))
        checkpoint.write(loaded=state["loaded"], answered=batches_fingerprint)

    plan = get_or_create_plan(
        merge_folder,
        entries,
        MergeRequest(input_fingerprints, name, run_date, part_size),
        save=False,
    )
    report = build_plan_report(plan.tracks).withColumn(
        "generated_at", timestamp_literal()
    )
    folder.export("dry_run", JSON_LINES).replace(report)

    log_plan_summary(plan)
    if go_ahead:
        deliver_pending_batches(merge_folder, plan)

    has_features = col("track_id").isNotNull().alias("has_features")
    return plan.tracks.join(
        feature_table.read_or_empty().select("track_id"),
        col("id") == col("track_id"),
        "left",
    ).select("id", "name", "artist", "weight", has_features, "ordinal", "part_no")
