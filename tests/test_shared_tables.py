"""Test that streaming and batch jobs share tables and write to them incrementally."""

import json
from datetime import datetime
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    FETCHED_AT,
    LATER_FETCHED_AT,
    make_batch,
    entry,
    item,
    page,
    stop_before_writing,
    collect_sorted,
    write_table,
)
from trackloom.features.coverage import enrich_entries
from trackloom.plans import refresh, upkeep
from trackloom.plans.features import sync_audio_features
from trackloom.plans.merge import merge_library
from trackloom.plans.shared_library import shared_library_run
from trackloom.plans.update import update_merged_library
from trackloom.sources.readers import read_entries, read_features
from trackloom.sources.tables import Table
from trackloom.streaming.weights import stream_track_weights


def write_raw_items(data_dir, file_name, *items):
    rows = [
        {
            "id": index,
            "playlist_source": "p",
            "raw_json": json.dumps(payload),
            "fetched_at": FETCHED_AT,
        }
        for index, payload in enumerate(items)
    ]
    return write_table(data_dir, "raw_playlist_items", rows, file_name)


def count_written_rows(table_path):
    return sum(
        pq.read_metadata(path).num_rows for path in Path(table_path).rglob("*.parquet")
    )


def test_shared_library_recovers_from_interruptions_and_supports_batch_jobs(
    spark, tmp_path, output
):
    pages_dir, items_dir, batches_dir = (
        tmp_path / name for name in ("pages", "items", "batches")
    )
    initial_features_path = write_table(
        tmp_path, "audio_features", [{"track_id": t, "tempo": 1.0} for t in "ab"]
    )
    paths = (str(pages_dir), str(items_dir), str(batches_dir), output)
    run = partial(
        shared_library_run, spark, *paths, starting_features=initial_features_path
    )
    write_table(
        pages_dir,
        "playlist_pages",
        [page(1, "p", 0, [item("a"), item("x"), item("y")])],
        "1",
    )
    write_table(
        batches_dir,
        "feature_batches",
        [make_batch(1, ["a"], [{"tempo": 2.0}], LATER_FETCHED_AT)],
        "1",
    )
    write_raw_items(items_dir, "1", item("a"), None)
    for table_name in ("supplied_positions", "rejected_items", "entries"):
        with stop_before_writing(table_name):
            run()

    write_table(
        pages_dir,
        "playlist_pages",
        [page(2, "p", 1, [None, item("c")], None, LATER_FETCHED_AT)],
        "2",
    )
    write_table(
        batches_dir,
        "feature_batches",
        [make_batch(2, ["a", "b"], [{"tempo": 3.0}] * 2)],
        "2",
    )
    assert collect_sorted(run(), "id", "weight", "has_features", "tempo") == [
        ("a", 2, True, 2.0),
        ("c", 1, False, None),
    ]
    summary_df = Table(spark, f"{output}/report/source_summary").read()
    assert collect_sorted(summary_df, "playlist_source", "entries") == [
        ("TOTAL", 3),
        ("p", 3),
    ]
    assert collect_sorted(
        Table(spark, f"{output}/rejected_items").read(), "reason"
    ) == [("no_track",)]

    entries_path = f"{output}/entries"
    features_path = f"{output}/features"
    enriched_df = enrich_entries(
        read_entries(spark, entries_path), read_features(spark, features_path)
    )
    assert collect_sorted(enriched_df, "id", "tempo") == [("a", 2.0)] * 2
    sync_result = sync_audio_features(
        spark, entries_path, features_path, str(batches_dir), f"{tmp_path}/synced"
    )
    assert collect_sorted(sync_result.features, "track_id", "tempo") == [
        ("a", 2.0),
        ("b", 3.0),
    ]
    with pytest.raises(ValueError, match="lacks id, playlist_source"):
        read_entries(spark, features_path)


def test_weights_stream_processes_appends_and_rejects_rewritten_table(
    spark, tmp_path, output
):
    table_path = f"{tmp_path}/entries"
    source_path = write_table(tmp_path, "tracks", [entry("p", "a")] * 1_000)
    refresh.import_entries(spark, source_path, table_path)
    assert collect_sorted(
        stream_track_weights(spark, table_path, output), "id", "weight"
    ) == [("a", 1_000)]

    refresh.append_entries(
        spark, write_raw_items(tmp_path, "new", item("a"), item("b")), table_path
    )
    assert count_written_rows(table_path) == 2
    stream_track_weights(spark, table_path, output)
    assert collect_sorted(Table(spark, f"{output}/weights").read(), "id", "weight") == [
        ("a", 1_001),
        ("b", 1),
    ]

    assert upkeep.compact_entries(spark, table_path).count() == 1_002
    assert upkeep.superseded_folders(spark, table_path).count() == 2
    with pytest.raises(ValueError, match="rewritten"):
        stream_track_weights(spark, table_path, output)
    recomputed_df = stream_track_weights(spark, table_path, f"{tmp_path}/anew")
    assert collect_sorted(recomputed_df, "id", "weight") == [("a", 1_001), ("b", 1)]


def test_reload_does_not_rewrite_unchanged_playlists(spark, tmp_path, output):
    existing_rows = [
        entry("p", "old"),
        *(entry(f"other {index}", "a") for index in range(1_000)),
    ]
    pages_path = write_table(
        tmp_path, "playlist_pages", [page(1, "p", 0, [item("a"), item("b")], 2)]
    )
    result = refresh.reload_playlists(
        spark, write_table(tmp_path, "tracks", existing_rows), pages_path, output
    )
    assert result.entries.count() == 1_002
    assert count_written_rows(f"{output}/entries") == 2 + 1


def test_only_fully_duplicated_loads_are_removed(spark, tmp_path, output):
    def make_load(playlist, day, *track_ids):
        return [
            entry(playlist, t, fetched_at=datetime(2026, 1, day), popularity=day)
            for t in track_ids
        ]

    duplicate_rows = make_load("p", 2, "b", "a", "a") + make_load("p", 5, "a", "a", "b")
    retained_rows = (
        make_load("p", 1, "a", "a", "b")
        + make_load("p", 3, "a", "b", "b")
        + make_load("q", 4, "a", "a", "b")
    )
    result = refresh.remove_double_loads(
        spark, write_table(tmp_path, "tracks", retained_rows + duplicate_rows), output
    )
    assert [
        duplicate_of and duplicate_of.day
        for *_, duplicate_of in collect_sorted(result.loads)
    ] == [None, 1, None, 1, None]
    assert (
        collect_sorted(result.removed_entries, "popularity") == [(2,)] * 3 + [(5,)] * 3
    )
    assert (
        collect_sorted(result.entries, "popularity")
        == [(1,)] * 3 + [(3,)] * 3 + [(4,)] * 3
    )

    rerun = refresh.remove_double_loads(spark, f"{output}/entries", output)
    assert rerun.removed_entries.isEmpty() and collect_sorted(
        rerun.entries
    ) == collect_sorted(result.entries)


def test_incremental_updates_append_to_delivered_merge(spark, tmp_path, output):
    entries_path = write_table(
        tmp_path, "tracks", [entry("p", t, name=t) for t in "mnoo"]
    )
    items_dir = tmp_path / "items"
    update = partial(
        update_merged_library, spark, entries_path, str(items_dir), output, part_size=2
    )

    def read_batches():
        return collect_sorted(
            Table(spark, f"{output}/batches").read(), "part_no", "first_pos", "uris"
        )

    merge_library(spark, entries_path, output, go_ahead=True, part_size=2)
    delivered_batches = read_batches()
    write_raw_items(
        items_dir, "1", item("z", name="a"), item("y", name="b"), item("o", name="a")
    )
    assert update().batches.count() == 2 and read_batches() == delivered_batches
    for table_name in ("batches", "progress"):
        with stop_before_writing(table_name):
            update(go_ahead=True)

    write_raw_items(items_dir, "2", item("x", name=""), item("y", name=""))
    assert collect_sorted(
        update(go_ahead=True).tracks.drop("artist", "part_no", "pos_in_part")
    ) == [
        ("m", "m", False, 1, 0, 1),
        ("n", "n", False, 1, 0, 2),
        ("o", "o", False, 3, 1, 3),
        ("x", "", True, 1, 1, 6),
        ("y", "b", True, 2, 2, 5),
        ("z", "a", True, 1, 1, 4),
    ]
    new_batches = [
        (2, 1, ["music:track:z"]),
        (3, 0, ["music:track:y"]),
        (3, 1, ["music:track:x"]),
    ]
    assert read_batches() == delivered_batches + new_batches
    assert count_written_rows(f"{output}/entries") == 5
