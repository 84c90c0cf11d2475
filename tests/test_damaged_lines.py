"""Tests that corrupt records never fail a job. The JSON is synthetic and deliberately malformed."""

import json
import logging
from datetime import datetime

import pytest

from tests.support import (
    FETCHED_AT,
    make_batch,
    entry,
    item,
    page,
    collect_sorted,
    write_table,
)
from trackloom.plans import features, load, refresh
from trackloom.plans.full_run import full_merge_run
from trackloom.sources.readers import read_entries
from trackloom.sources.tables import Table
from trackloom.streaming.features import stream_feature_upsert
from trackloom.streaming.items import append_new_items
from trackloom.streaming.pages import stream_load_pages


def write_truncated_records(folder, record, file_name="landed.json"):
    """Write one intact and two truncated copies of a record; return the folder and truncated line."""
    line = json.dumps(record, default=datetime.isoformat)
    folder.mkdir(exist_ok=True)
    (folder / file_name).write_text(f"{line[:-9]}\n{line}\n{line[:-9]}\n")
    return str(folder), line[:-9]


@pytest.mark.parametrize(
    "job", ["load", "resume", "reload", "run", "stream", "quarantine"]
)
def test_loads_valid_page_and_quarantines_corrupt_records(spark, tmp_path, output, job):
    pages_dir, truncated_line = write_truncated_records(
        tmp_path / "pages", page(1, "p", 0, [item("a")], total=1)
    )
    manifest_path = tmp_path / "playlists.txt"
    snapshots_dir = tmp_path / "snapshots"
    manifest_path.write_text("p")
    snapshots_dir.mkdir()
    entries_path = write_table(tmp_path, "tracks", [entry("p", "old")])
    load_dir = f"{output}/load" if job == "run" else output
    {
        "load": lambda: load.load_playlists(
            spark, str(manifest_path), pages_dir, output
        ),
        "resume": lambda: load.resume_playlist_load(
            spark, str(manifest_path), str(snapshots_dir), pages_dir, output
        ),
        "reload": lambda: refresh.reload_playlists(
            spark, entries_path, pages_dir, output
        ),
        "run": lambda: full_merge_run(spark, str(manifest_path), pages_dir, output),
        "stream": lambda: stream_load_pages(spark, pages_dir, output),
        "quarantine": lambda: load.quarantine_items(
            spark, pages_dir, f"{output}/quarantine"
        ),
    }[job]()

    quarantined = collect_sorted(
        Table(spark, f"{load_dir}/quarantine").read(), "reason", "raw_text", "file"
    )
    assert (
        quarantined
        == [("unreadable_page", truncated_line, f"file:{pages_dir}/landed.json")] * 2
    )
    if job != "quarantine":
        assert collect_sorted(
            read_entries(spark, f"{load_dir}/entries"), "playlist_source", "id"
        ) == [("p", "a")]


def test_restarted_stream_does_not_reprocess_corrupt_records(spark, tmp_path, output):
    for i in range(2):
        pages_dir, _ = write_truncated_records(
            tmp_path / "pages", page(i, "p", i, [item(f"t{i}")]), f"{i}.json"
        )
        loaded_df = stream_load_pages(spark, pages_dir, output)
    assert collect_sorted(loaded_df, "id") == [("t0",), ("t1",)]
    assert Table(spark, f"{output}/quarantine").read().count() == 4


def test_raw_item_jobs_tolerate_corrupt_records(spark, tmp_path, caplog):
    record = {
        "id": 1,
        "playlist_source": "p",
        "fetched_at": FETCHED_AT,
        "raw_json": item("a"),
    }
    items_dir, truncated_line = write_truncated_records(tmp_path / "items", record)

    with caplog.at_level(logging.WARNING, "trackloom"):
        assert collect_sorted(
            refresh.append_entries(spark, items_dir, f"{tmp_path}/a")
        ) == [("p", 0, 1, 1, 1)]
    assert "landed.json" in caplog.text
    parsed_df = refresh.materialize_raw_items(spark, items_dir, f"{tmp_path}/b")
    assert (
        collect_sorted(parsed_df, "id", "raw_json")[1:] == [(None, truncated_line)] * 2
    )
    assert collect_sorted(
        append_new_items(spark, items_dir, f"{tmp_path}/c"), "id"
    ) == [("a",)]
    rejected_df = Table(spark, f"{tmp_path}/c/rejected_items").read()
    assert (
        collect_sorted(rejected_df, "reason", "raw_text")
        == [("damaged_line", truncated_line)] * 2
    )


def test_feature_batch_jobs_tolerate_corrupt_records(spark, tmp_path):
    batches_dir, truncated_line = write_truncated_records(
        tmp_path / "batches", make_batch(1, ["a"], [{"tempo": 90.0}])
    )
    entries_path = write_table(tmp_path, "tracks", [entry("p", "a")])
    sync_dir = f"{tmp_path}/synced"
    stream_dir = f"{tmp_path}/streamed"
    result = features.sync_audio_features(
        spark, entries_path, f"{sync_dir}/features", batches_dir, sync_dir
    )
    stream_feature_upsert(spark, batches_dir, stream_dir)

    assert result.failed_batches.isEmpty()
    for output_dir in (sync_dir, stream_dir):
        assert collect_sorted(
            Table(spark, f"{output_dir}/features").read(), "track_id", "tempo"
        ) == [("a", 90.0)]
        assert (
            collect_sorted(
                Table(spark, f"{output_dir}/damaged_batches").read(), "raw_text"
            )
            == [(truncated_line,)] * 2
        )
