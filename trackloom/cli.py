"""Command-line interface: one subcommand per job, with arguments derived from its signature."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import UnionType
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from trackloom.named_queries import discover_queries
from trackloom.plans import (
    document,
    exports,
    features,
    full_run,
    load,
    merge,
    questions,
    refresh,
    report,
    shared_library,
    training,
    update,
    upkeep,
)
from trackloom.session import create_session_builder
from trackloom.sources.tables import Table
from trackloom.streaming.features import stream_feature_upsert
from trackloom.streaming.items import append_new_items
from trackloom.streaming.pages import stream_load_pages
from trackloom.streaming.weights import stream_monthly_duplication, stream_track_weights


def run_query(
    spark: SparkSession, name: str, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Run a named query on a data directory and save the full result if an output is given."""
    queries = discover_queries()
    if name not in queries:
        raise SystemExit(
            f"There is no query {name}. Choose from: {', '.join(sorted(queries))}"
        )
    result = queries[name](spark, data_dir)
    return Table(spark, output).replace(result) if output else result


COMMANDS = {
    "run": full_run.full_merge_run,
    "catch-up": shared_library.shared_library_run,
    "load": load.load_playlists,
    "resume-load": load.resume_playlist_load,
    "quarantine": load.quarantine_items,
    "import": refresh.import_entries,
    "append": refresh.append_entries,
    "reload": refresh.reload_playlists,
    "remove-double-loads": refresh.remove_double_loads,
    "materialize": refresh.materialize_raw_items,
    "materialize-features": features.materialize_raw_features,
    "sync-features": features.sync_audio_features,
    "upsert-checkpoints": features.upsert_feature_checkpoints,
    "analyze": report.analyze_library,
    "dry-run": merge.dry_run_report,
    "unique-tracks": merge.save_unique_tracks,
    "merge": merge.merge_library,
    "resume-merge": merge.resume_merge_delivery,
    "update-merge": update.update_merged_library,
    "merge-per-owner": merge.merge_per_owner,
    "export-json": exports.export_analysis_json,
    "export-csv": exports.export_csv,
    "catalog": exports.normalize_catalog,
    "document": document.publish_analysis_document,
    "learn-moods": training.learn_mood_clusters,
    "learn-favorites": training.learn_favorites,
    "estimate-features": training.estimate_missing_features,
    "recommend": training.recommend_tracks,
    "stream-pages": stream_load_pages,
    "stream-items": append_new_items,
    "stream-features": stream_feature_upsert,
    "stream-weights": stream_track_weights,
    "stream-months": stream_monthly_duplication,
    "sql": questions.run_sql,
    "describe": questions.describe_tables,
    "search": questions.search_library,
    "lookup": questions.look_up_entries,
    "weights": questions.list_weights,
    "paths": questions.read_item_paths,
    "compact": upkeep.compact_entries,
    "superseded": upkeep.superseded_folders,
    "query": run_query,
}

_ARGUMENT_OPTIONS_BY_TYPE = {
    str: {},
    int: {"type": int},
    bool: {"action": "store_true"},
    date: {"type": date.fromisoformat},
    datetime: {"type": datetime.fromisoformat},
    list[str]: {"nargs": "+"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all commands."""
    parser = argparse.ArgumentParser(
        "trackloom", description="Analyse and merge playlists."
    )
    parser.add_argument(
        "--show", type=int, default=50, help="rows to print of each result"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0]
        _add_arguments(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of each table that it returns."""
    arguments = vars(build_parser().parse_args(argv))
    command = arguments.pop("command")
    num_rows = arguments.pop("show")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("trackloom").setLevel(logging.INFO)

    spark = create_session_builder(f"trackloom {command}").getOrCreate()
    try:
        result = COMMANDS[command](spark, **arguments)
    except (FileNotFoundError, FileExistsError) as error:
        raise SystemExit(str(error)) from error

    if num_rows:
        tables = (
            {command: result} if isinstance(result, DataFrame) else result._asdict()
        )
        for name, df in tables.items():
            print(f"{name}:")
            df.show(num_rows, truncate=50)


def _add_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    """Add an argument for each job parameter after ``spark``; keyword-only ones become options."""
    for parameter in list(inspect.signature(job).parameters.values())[1:]:
        arg_type = parameter.annotation
        settings = _ARGUMENT_OPTIONS_BY_TYPE[
            get_args(arg_type)[0] if isinstance(arg_type, UnionType) else arg_type
        ]
        if parameter.kind is parameter.KEYWORD_ONLY:
            option = "--" + parameter.name.replace("_", "-")
            help_text = "default: %(default)s" if parameter.default else None
            parser.add_argument(
                option, default=parameter.default, help=help_text, **settings
            )
        else:
            parser.add_argument(parameter.name, **settings)
