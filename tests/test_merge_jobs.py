"""Tests for the merge jobs and the full run, including recovery from mid-run failures."""

import logging
from datetime import date
from pathlib import Path

import pytest

from tests.support import (
    make_batch,
    entry,
    item,
    read_json_records,
    note,
    page,
    stop_before_writing,
    collect_sorted,
    write_table,
)
from trackloom.plans import merge
from trackloom.plans.full_run import full_merge_run
from trackloom.sources.tables import Table

IDS = [f"t{n:03d}" for n in range(520)]
URIS = [f"music:track:{track_id}" for track_id in IDS]


@pytest.fixture
def entries(spark, tmp_path):
    return write_table(
        tmp_path, "tracks", [entry(p, track) for track in IDS[::-1] for p in "ab"]
    )


def read_delivered_uris(spark, output):
    batches = collect_sorted(
        Table(spark, f"{output}/batches").read(), "part_no", "first_pos", "uris"
    )
    return [uri for _, _, uris in batches for uri in uris]


def test_two_large_playlists_merge_into_two_parts(spark, tmp_path, output):
    rows = [entry("playlist_1", str(n % 6_963)) for n in range(9_487)]
    rows += [entry("playlist_2", str(6_888 + n % 7_206)) for n in range(10_027)]
    entries_path = write_table(tmp_path, "tracks", rows)

    report_df = merge.dry_run_report(
        spark, entries_path, "playlist_1", "playlist_2", f"{output}/report"
    )
    counts = collect_sorted(
        report_df, "total_entries", "unique_tracks", "duplicates_removed", "in_both"
    )
    assert counts == [(19_514, 14_094, 5_420, 75)]
    description = "Merged playlist created on 2026-05-04"
    assert collect_sorted(
        merge.merge_library(
            spark, entries_path, output, run_date=date(2026, 5, 4)
        ).parts
    ) == [
        (1, "Master Library 2026-05-04 (Part 1)", 10_000, 100, description, False),
        (2, "Master Library 2026-05-04 (Part 2)", 4_094, 41, description, False),
    ]


def test_merge_defaults_to_dry_run_and_logs_plan(spark, entries, output, caplog):
    with caplog.at_level(logging.INFO, "trackloom"):
        options = {"name": "100% Mix", "description": "All of it", "public": True}
        result = merge.merge_library(spark, entries, output, part_size=520, **options)
    assert "520 tracks in 1 part" in caplog.text
    assert collect_sorted(result.parts) == [(1, "100% Mix", 520, 6, "All of it", True)]
    assert not Path(output).exists()


def test_parts_are_written_separately_in_ordered_batches(spark, entries, output):
    merge.merge_library(
        spark, entries, output, name="Mix", go_ahead=True, part_size=250
    )

    assert read_delivered_uris(spark, output) == URIS
    batch_sizes = collect_sorted(
        Table(spark, f"{output}/batches").read(), "part_no", "batch_no", "track_count"
    )
    assert batch_sizes[2:] == [
        (1, 2, 50),
        (2, 0, 100),
        (2, 1, 100),
        (2, 2, 50),
        (3, 0, 20),
    ]
    assert len(list(Path(output).glob("batches/*/part=*/*.parquet"))) == 3
    assert collect_sorted(
        Table(spark, f"{output}/progress").read().drop("error", "saved_at")
    ) == [
        (1, "Mix (Part 1)", 250, True),
        (2, "Mix (Part 2)", 250, True),
        (3, "Mix (Part 3)", 20, True),
    ]


@pytest.mark.parametrize("table", ["batches", "progress"])
def test_restart_reuses_saved_plan_without_duplicating_batches(
    spark, entries, tmp_path, output, monkeypatch, table
):
    monkeypatch.setattr(merge, "PARTS_PER_STEP", 1)
    with stop_before_writing(table, after_writes=1):
        merge.merge_library(spark, entries, output, go_ahead=True, part_size=250)
    assert 0 < len(read_delivered_uris(spark, output)) < len(URIS)

    changed_entries_path = write_table(
        tmp_path / "changed", "tracks", [entry("a", "new")]
    )
    merge.merge_library(spark, changed_entries_path, output, go_ahead=True)
    assert read_delivered_uris(spark, output) == URIS
    progress_df = Table(spark, f"{output}/progress").read()
    assert collect_sorted(progress_df, "target_no", "complete") == [
        (1, True),
        (2, True),
        (3, True),
    ]


def test_completed_merge_rejects_rerun_with_different_inputs_or_name(
    spark, entries, tmp_path, output
):
    for _ in range(2):
        merge.merge_library(spark, entries, output, name="First", go_ahead=True)
    assert read_delivered_uris(spark, output) == URIS
    other_entries_path = write_table(tmp_path / "other", "tracks", [entry("a", "new")])
    with pytest.raises(FileExistsError, match="other inputs;"):
        merge.merge_library(spark, other_entries_path, output, name="First")
    with pytest.raises(FileExistsError, match="other name;"):
        merge.merge_library(spark, entries, output, name="Second")


def test_resumed_delivery_sends_remaining_tracks_only_once(
    spark, entries, tmp_path, output
):
    progress_rows = [
        note(1, 250, True),
        note(1, 100),
        note(2, 130),
        note(2, 30),
        note(9, 1),
    ]
    progress_path = write_table(tmp_path, "write_progress", progress_rows)

    result = merge.resume_merge_delivery(
        spark, entries, progress_path, output, name="M", part_size=250
    )
    assert read_delivered_uris(spark, output) == URIS[380:]
    batches = collect_sorted(
        result.batches, "part_no", "batch_no", "first_pos", "track_count"
    )
    assert batches == [(2, 0, 130, 100), (2, 1, 230, 20), (3, 0, 0, 20)]
    assert collect_sorted(result.progress.drop("error", "saved_at")) == [
        (1, "target-1", 250, True),
        (2, "target-2", 250, True),
        (3, "M (Part 3)", 20, True),
    ]

    updated_progress_path = f"{output}/progress"
    rerun_output = str(tmp_path / "elsewhere")
    rerun = merge.resume_merge_delivery(
        spark, entries, updated_progress_path, rerun_output, part_size=250
    )
    assert rerun.batches.isEmpty()


def test_dry_run_report_is_saved_with_sample_tracks(spark, entries, output):
    merge.dry_run_report(spark, entries, "a", "b", output)
    (report,) = read_json_records(output)
    assert {
        "before",
        "after",
        "impact",
        "overlap",
        "weight_stats",
        "generated_at",
    } < set(report)
    assert report["impact"] == {"duplicates_removed": 520, "reduction_pct": 50.0}
    assert [track["id"] for track in report["top_weighted"]] == IDS[:10]
    assert [track["id"] for track in report["first_tracks"]] == IDS[:20]
    with pytest.raises(ValueError, match="different"):
        merge.dry_run_report(spark, entries, "a", "a", output)


def test_merge_builds_library_per_owner_and_reports_unowned_playlists(
    spark, tmp_path, output
):
    owners = {"p1": "ann", "p2": "ann", "p3": "bo", "p4": None}
    playlists = [
        {"playlist_id": playlist, "owner_id": owner}
        for playlist, owner in owners.items()
    ]
    rows = [
        entry("p1", "x", name="B"),
        entry("p2", "x", name="C"),
        entry("p2", "y", name="A"),
    ]
    rows += [entry("p3", "x", name="A"), entry("p4", "x"), entry("p5", "x")]

    result = merge.merge_per_owner(
        spark,
        write_table(tmp_path, "tracks", rows),
        write_table(tmp_path, "playlists", playlists),
        output,
        part_size=1,
    )
    assert collect_sorted(result.libraries.drop("artist")) == [
        ("ann", "x", "B", 2, 2, 2),
        ("ann", "y", "A", 1, 1, 1),
        ("bo", "x", "A", 1, 1, 1),
    ]
    unowned = collect_sorted(result.unowned_playlists)
    assert unowned == [("p4", 1, "no_owner"), ("p5", 1, "unknown_playlist")]


@pytest.fixture
def full_run(spark, tmp_path, output):
    manifest_path = tmp_path / "playlists.txt"
    manifest_path.write_text("p\n")
    page_rows = [page(1, "p", 0, [item("b"), item("a"), item("b"), None], total=4)]
    pages_path = write_table(tmp_path, "playlist_pages", page_rows)

    def run(**options):
        tracks_df = full_merge_run(
            spark, str(manifest_path), pages_path, output, **options
        )
        return collect_sorted(tracks_df, "id", "weight", "has_features", "ordinal")

    return run


def test_full_run_stops_after_dry_run_by_default(spark, full_run, output):
    assert full_run() == [("a", 1, False, 1), ("b", 2, False, 2)]
    assert {path.name for path in Path(output).iterdir()} == {"load", "dry_run"}
    (report,) = read_json_records(f"{output}/dry_run")
    assert report["after"] == {"unique_tracks": 2, "parts": 1}
    assert report["impact"] == {"duplicates_removed": 1, "reduction_pct": 33.3}


def test_full_run_accepts_new_pages_until_merge_completes(spark, full_run, tmp_path):
    full_run()
    write_table(tmp_path, "playlist_pages", [page(2, "p", 0, [item("c")], total=1)])
    assert full_run(go_ahead=True) == [("c", 1, False, 1)]
    write_table(tmp_path, "playlist_pages", [])
    with pytest.raises(FileExistsError, match="other inputs"):
        full_run(go_ahead=True)


def test_full_run_resumes_after_failure_at_each_stage(
    spark, full_run, tmp_path, output
):
    batch_rows = [
        make_batch(1, ["b", "not loaded"], [{"tempo": 90.0}, {"tempo": 80.0}])
    ]
    batches_path = write_table(tmp_path, "feature_batches", batch_rows)

    for table in ("entries", "features", "dry_run", "plan", "progress"):
        with stop_before_writing(table):
            full_run(feature_batches=batches_path, go_ahead=True)
        assert Path(output, "dry_run").exists() or not Path(output, "merge").exists()

    tracks = full_run(feature_batches=batches_path, go_ahead=True)
    assert tracks == [("a", 1, False, 1), ("b", 2, True, 2)]
    assert read_delivered_uris(spark, f"{output}/merge") == [
        "music:track:a",
        "music:track:b",
    ]
    assert collect_sorted(Table(spark, f"{output}/features").read(), "track_id") == [
        ("b",)
    ]
    assert len(list(Path(output, "load", "entries").iterdir())) == 1
