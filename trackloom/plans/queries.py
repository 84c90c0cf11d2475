"""Named queries that run a batch job on a data folder.

Each query writes the job's tables to a scratch folder and returns the job's main result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join

from trackloom.defaults import FIRST_PLAYLIST, QUERY_RUN_DATE, SECOND_PLAYLIST
from trackloom.features.profile import MAIN_MEASURES
from trackloom.library.catalog import union_catalog
from trackloom.models.estimates import TARGET_DEFAULTS
from trackloom.plans import (
    document,
    exports,
    features,
    full_run,
    load,
    merge,
    refresh,
    report,
    shared_library,
    training,
    update,
)
from trackloom.sources.folder import get_table_path
from trackloom.sources.scratch import make_scratch_path


def load_playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries of every fully fetched playlist in the manifest."""
    locations = _resolve_job_locations(
        spark, data_dir, "manifest_lines", "playlist_pages"
    )
    return load.load_playlists(spark, *locations).entries.drop("fetched_at")


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name, load state, and entry and track counts of each playlist in the manifest."""
    playlists, *locations = _resolve_job_locations(
        spark, data_dir, "playlists", "manifest_lines", "playlist_pages"
    )
    return load.load_playlists(spark, *locations, playlists=playlists).report


def resume_playlist_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume an interrupted load from checkpoint files and pages, and return its entries."""
    input_tables = ("manifest_lines", "playlist_snapshots", "playlist_pages")
    result = load.resume_playlist_load(
        spark, *_resolve_job_locations(spark, data_dir, *input_tables)
    )
    return result.entries.drop("fetched_at")


def quarantine_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every unreadable page and invalid item with its rejection reason."""
    locations = _resolve_job_locations(spark, data_dir, "playlist_pages")
    return load.quarantine_items(spark, *locations).drop("raw_text", "file")


def append_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return entry counts per playlist before and after appending the raw items."""
    tracks, raw_items, entry_table = _resolve_job_locations(
        spark, data_dir, "tracks", "raw_playlist_items"
    )
    refresh.import_entries(spark, tracks, entry_table)
    return refresh.append_entries(spark, raw_items, entry_table)


def reload_playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the refetched playlists and return the additions and removals per playlist."""
    locations = _resolve_job_locations(spark, data_dir, "tracks", "playlist_pages")
    return refresh.reload_playlists(spark, *locations).changes


def remove_double_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every playlist load and, if it was removed, the earlier load it duplicates."""
    return refresh.remove_double_loads(
        spark, *_resolve_job_locations(spark, data_dir, "tracks")
    ).loads


def materialize_raw_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed table rebuilt from the raw item archive."""
    locations = _resolve_job_locations(spark, data_dir, "raw_playlist_items")
    return refresh.materialize_raw_items(spark, *locations).drop(
        "fetched_at", "raw_json"
    )


def sync_audio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature table after upserting the fetched responses for existing tracks."""
    locations = _resolve_job_locations(
        spark, data_dir, "tracks", "audio_features", "feature_batches"
    )
    return features.sync_audio_features(spark, *locations).features


def upsert_feature_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature table after upserting from the checkpoint files."""
    locations = _resolve_job_locations(
        spark, data_dir, "audio_features", "feature_checkpoints"
    )
    return features.upsert_feature_checkpoints(spark, *locations).features


def materialize_raw_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features in the checkpoint files, each with its raw JSON response."""
    locations = _resolve_job_locations(spark, data_dir, "feature_checkpoints")
    features_df = features.materialize_raw_features(spark, *locations).features
    return features_df.select(
        "track_id", "raw_json", "raw_keys", *MAIN_MEASURES, "key", "mode", "fetched_at"
    )


def shared_library_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each playlist's track weights and audio features from tables shared by all loaders."""
    input_tables = (
        "audio_features",
        "playlist_pages",
        "raw_playlist_items",
        "feature_batches",
    )
    starting_features, *locations = _resolve_job_locations(
        spark, data_dir, *input_tables
    )
    return shared_library.shared_library_run(
        spark, *locations, starting_features=starting_features
    )


def analyze_library(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the index of the full library report."""
    result = report.analyze_library(
        spark, *_resolve_job_locations(spark, data_dir, "tracks")
    )
    return report.build_report_index(result)


def dry_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dry-run metrics for merging the two default playlists."""
    tracks, output = _resolve_job_locations(spark, data_dir, "tracks")
    return merge.dry_run_report(spark, tracks, FIRST_PLAYLIST, SECOND_PLAYLIST, output)


def dedup_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated tracks, each with its date range and provenance."""
    return merge.save_unique_tracks(
        spark, *_resolve_job_locations(spark, data_dir, "tracks")
    )


def merge_library(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all playlists into one sorted list, split into parts of 10,000 and batches of 100."""
    locations = _resolve_job_locations(spark, data_dir, "tracks")
    result = merge.merge_library(
        spark, *locations, run_date=QUERY_RUN_DATE, go_ahead=True
    )
    return result.plan.drop("weight")


def resume_merge_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batches still pending for the target playlists after an interrupted delivery."""
    locations = _resolve_job_locations(spark, data_dir, "tracks", "write_progress")
    batches = merge.resume_merge_delivery(
        spark, *locations, run_date=QUERY_RUN_DATE
    ).batches
    return batches.withColumn("uris", array_join("uris", ","))


def update_merged_library(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivered library with new tracks from the raw items appended."""
    locations = _resolve_job_locations(spark, data_dir, "tracks", "raw_playlist_items")
    options = {"run_date": QUERY_RUN_DATE, "go_ahead": True}
    return update.update_merged_library(spark, *locations, **options).tracks


def merge_per_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each owner's playlists into a separate library."""
    locations = _resolve_job_locations(spark, data_dir, "tracks", "playlists")
    return merge.merge_per_owner(spark, *locations).libraries


def full_merge_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline (load, features, dry run, merge) and return the merged tracks."""
    manifest, pages, batches, output = _resolve_job_locations(
        spark, data_dir, "manifest_lines", "playlist_pages", "feature_batches"
    )
    options = {"feature_batches": batches, "run_date": QUERY_RUN_DATE, "go_ahead": True}
    return full_run.full_merge_run(spark, manifest, pages, output, **options)


def export_analysis_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row, entry and track counts read back from each of the four JSON exports."""
    json_exports = exports.export_analysis_json(
        spark, *_resolve_job_locations(spark, data_dir, "tracks")
    )
    return exports.compute_export_totals(json_exports)


def csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all entries to CSV and read them back."""
    return exports.export_csv(spark, *_resolve_job_locations(spark, data_dir, "tracks"))


def normalize_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the catalog's tracks, artists and albums."""
    catalog = exports.normalize_catalog(
        spark, *_resolve_job_locations(spark, data_dir, "tracks")
    )
    return union_catalog(catalog.tracks, catalog.artists, catalog.albums)


def analysis_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published JSON document's values, one row per top-level key or array element."""
    locations = _resolve_job_locations(spark, data_dir, "tracks", "audio_features")
    return document.publish_analysis_document(spark, *locations)


def mood_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each track to one of eight clusters based on its audio features."""
    locations = _resolve_job_locations(spark, data_dir, "audio_features")
    return training.learn_mood_clusters(spark, *locations).tracks


def favorite_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each track's probability of being a favorite from its audio features."""
    locations = _resolve_job_locations(spark, data_dir, "tracks", "audio_features")
    return training.learn_favorites(spark, *locations).scores


def estimate_missing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate energy, valence and tempo for tracks without features and for held-out tracks."""
    locations = _resolve_job_locations(
        spark, data_dir, "tracks", "audio_features", "artist_genres"
    )
    estimates = training.estimate_missing_features(spark, *locations).estimates
    return estimates.select("id", "split", *TARGET_DEFAULTS)


def recommend_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten tracks per playlist, flagging any that matches its held-out track."""
    return training.recommend_tracks(
        spark, *_resolve_job_locations(spark, data_dir, "tracks")
    ).suggestions


def _resolve_job_locations(
    spark: SparkSession, data_dir: str, *tables: str
) -> list[str]:
    """Return a job's input table paths, followed by a new scratch path for its output."""
    return [
        *(get_table_path(data_dir, table) for table in tables),
        make_scratch_path(spark, "job"),
    ]
