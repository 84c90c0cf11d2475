"""Tests for jobs that load and refresh entries and features. Malformed JSON is deliberate test data."""

import json

import pytest

from tests.support import (
    FETCHED_AT,
    LATER_FETCHED_AT,
    make_batch,
    entry,
    item,
    page,
    make_raw_page,
    collect_sorted,
    write_table,
)
from trackloom.plans import features, load, refresh
from trackloom.sources.readers import read_entries, read_features

PAGES = [
    page(1, "007", 0, [item("a"), None, item("a"), item("")], total=4),
    page(2, "holed", 0, [item("b")], total=101),
    make_raw_page(3, "holed", 100, '{"items": ['),
    make_raw_page(4, "refused", 0, '{"error": 429}'),
    page(5, "unlisted", 0, [item("c"), None], total=2),
    page(6, "emptied", 0, [], total=0),
]


@pytest.fixture
def manifest(tmp_path):
    path = tmp_path / "playlists.txt"
    path.write_text("007\nholed\nrefused\nemptied\nnever fetched\n007\n")
    return str(path)


@pytest.fixture
def pages(spark, tmp_path):
    return write_table(tmp_path, "playlist_pages", PAGES)


def write_raw_items(folder, *payloads):
    rows = [
        {"id": n, "playlist_source": "p", "raw_json": payload, "fetched_at": FETCHED_AT}
        for n, payload in enumerate(payloads)
    ]
    return write_table(folder, "raw_playlist_items", rows)


@pytest.mark.parametrize("broadcast_limit", [0, 1_000])
def test_load_preserves_duplicates_and_reports_rejected_records(
    spark, manifest, pages, output, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(
        "trackloom.ingest.manifest.MAX_BROADCAST_PLAYLISTS", broadcast_limit
    )
    result = load.load_playlists(
        spark, manifest, pages, output, fetched_at=LATER_FETCHED_AT
    )
    columns = ["playlist_source", "position", "id", "explicit", "fetched_at"]
    assert collect_sorted(result.entries, *columns) == [
        ("007", 0, "a", False, LATER_FETCHED_AT),
        ("007", 2, "a", False, LATER_FETCHED_AT),
    ]
    assert collect_sorted(result.playlist_states) == [
        ("007", "whole", 4, 4),
        ("emptied", "whole", 0, 0),
        ("holed", "incomplete", 101, 1),
        ("never fetched", "unfetched", None, 0),
        ("refused", "unreadable", None, 0),
    ]
    assert collect_sorted(result.quarantine, "page_id", "item_index", "reason") == [
        (1, 1, "no_track"),
        (1, 3, "no_id"),
        (3, -1, "unreadable_page"),
        (4, -1, "unreadable_page"),
    ]
    assert collect_sorted(result.summary) == [(1, 2, 1)]


def test_missing_manifest_raises_and_preserves_existing_entries(
    spark, manifest, pages, output
):
    load.load_playlists(spark, manifest, pages, output)
    with pytest.raises(FileNotFoundError):
        load.load_playlists(spark, manifest + ".gone", pages, output)
    assert read_entries(spark, f"{output}/entries").count() == 2


def test_quarantine_preserves_raw_text(spark, pages, output):
    quarantine_df = load.quarantine_items(spark, pages, output)
    raw_texts = {
        (row.page_id, row.item_index): row.raw_text for row in quarantine_df.collect()
    }
    assert json.loads(raw_texts[1, 3]) == item("")
    assert raw_texts[1, 1] == "null"
    assert raw_texts[3, -1] == '{"items": ['


def test_resumed_load_records_progress_and_is_idempotent(
    spark, manifest, tmp_path, output
):
    snapshot_dir = tmp_path / "snapshots"
    snapshot_dir.mkdir()
    for playlist, body in {
        "007": json.dumps({"tracks": [item("saved")], "next_offset": 1}),
        "never fetched": json.dumps(
            {"tracks": [item("x"), item("y")], "next_offset": 2}
        ),
        "refused": json.dumps([item("bare")]),
        "holed": '{"tracks": [',
    }.items():
        (snapshot_dir / f"playlist_{playlist}.json").write_text(body)
    pages_path = write_table(tmp_path, "playlist_pages", PAGES)

    for _ in range(2):
        result = load.resume_playlist_load(
            spark, manifest, str(snapshot_dir), pages_path, output
        )

    assert collect_sorted(
        result.entries, "playlist_source", "position", "origin", "id"
    ) == [
        ("007", 0, "snapshot", "saved"),
        ("007", 2, "page", "a"),
        ("refused", 0, "snapshot", "bare"),
    ]
    assert read_entries(spark, f"{output}/entries").count() == 3
    assert collect_sorted(
        result.playlist_states, "playlist_id", "complete", "next_offset"
    ) == [
        ("007", True, 4),
        ("emptied", True, 0),
        ("holed", False, 1),
        ("never fetched", False, 2),
        ("refused", True, 1),
    ]
    assert collect_sorted(result.unusable_snapshots) == [
        ("holed", "playlist_holed.json")
    ]


def test_append_creates_table_and_does_not_deduplicate(spark, tmp_path, output):
    raw_items_path = write_raw_items(
        tmp_path, json.dumps(item("a", name="Alpha")), "null", "{"
    )
    first_run = refresh.append_entries(
        spark, raw_items_path, output, fetched_at=FETCHED_AT
    )
    second_run = refresh.append_entries(
        spark, raw_items_path, output, fetched_at=LATER_FETCHED_AT
    )
    assert collect_sorted(first_run) == [("p", 0, 1, 1, 1)]
    assert collect_sorted(second_run) == [("p", 1, 1, 2, 1)]
    entries_df = read_entries(spark, output)
    assert collect_sorted(entries_df, "name", "fetched_at") == [
        ("Alpha", FETCHED_AT),
        ("Alpha", LATER_FETCHED_AT),
    ]


def test_append_without_valid_items_writes_nothing(spark, tmp_path):
    table_path = tmp_path / "entries"
    assert (
        collect_sorted(
            refresh.append_entries(
                spark, write_raw_items(tmp_path, "null"), str(table_path)
            )
        )
        == []
    )
    assert not table_path.exists()


def test_materialize_preserves_raw_json_and_overwrites_on_rerun(
    spark, tmp_path, output
):
    payloads = [' {"track": {"id": "a"}} ', "{"]
    for _ in range(2):
        parsed_df = refresh.materialize_raw_items(
            spark, write_raw_items(tmp_path, *payloads), output
        )
    assert collect_sorted(parsed_df, "id", "explicit", "raw_json") == [
        ("a", None, payloads[0]),
        (None, None, "{"),
    ]
    assert read_entries(spark, output).count() == 2


def test_reload_replaces_only_complete_playlists_and_is_idempotent(
    spark, pages, tmp_path, output
):
    existing_rows = [
        entry(playlist, "old") for playlist in ("007", "holed", "emptied", "untouched")
    ]
    first_run = refresh.reload_playlists(
        spark, write_table(tmp_path, "tracks", existing_rows), pages, output
    )
    second_run = refresh.reload_playlists(spark, f"{output}/entries", pages, output)

    expected = [("007", "a"), ("007", "a"), ("holed", "old")]
    expected += [("unlisted", "c"), ("untouched", "old")]
    assert collect_sorted(first_run.entries, "playlist_source", "id") == expected
    assert collect_sorted(second_run.entries, "playlist_source", "id") == expected
    assert collect_sorted(first_run.changes) == [
        ("007", "replaced", 1, 2, 1, 1),
        ("emptied", "replaced", 1, 0, 0, 1),
        ("holed", "kept", 1, 1, 0, 0),
        ("unlisted", "added", 0, 1, 1, 0),
        ("untouched", "kept", 1, 1, 0, 0),
    ]
    assert collect_sorted(first_run.skipped_playlists, "playlist_id") == [
        ("holed",),
        ("refused",),
    ]


def test_feature_sync_creates_table_and_reports_failures(spark, tmp_path, output):
    entries_path = write_table(
        tmp_path, "tracks", [entry("p", track) for track in "abc"]
    )
    batch_rows = [
        make_batch(
            1, ["a", "not stored", "b"], [{"id": "b", "tempo": 90.0}, {"tempo": 1.0}]
        ),
        make_batch(2, ["c"], None, http_status=403),
    ]
    batches_path = write_table(tmp_path, "feature_batches", batch_rows)
    features_path = f"{output}/features"

    for outcome in ("inserted", "replaced"):
        result = features.sync_audio_features(
            spark, entries_path, features_path, batches_path, output
        )
        assert collect_sorted(result.features, "track_id", "outcome") == [
            ("a", outcome)
        ]

    assert collect_sorted(read_features(spark, features_path), "track_id", "tempo") == [
        ("a", 90.0)
    ]
    assert collect_sorted(result.coverage) == [(3, 1, 2, 1)]
    failures = collect_sorted(result.failed_batches, "batch_id", "reason")
    assert failures == [(1, "short_response"), (2, "no_response")]


def test_checkpoint_upsert_reports_unreadable_files(spark, tmp_path, output):
    features_path = write_table(
        tmp_path, "audio_features", [{"track_id": "a", "tempo": 1.0, "key": 2}]
    )
    bodies = [
        '{"features": {"a": {"tempo": 99}, "b": {}, "c": null}}',
        '{"features": {"a"',
    ]
    checkpoint_rows = [
        {"checkpoint_id": n, "saved_at": LATER_FETCHED_AT, "body": body}
        for n, body in enumerate(bodies)
    ]
    checkpoints_path = write_table(tmp_path, "feature_checkpoints", checkpoint_rows)

    result = features.upsert_feature_checkpoints(
        spark, features_path, checkpoints_path, output
    )
    assert collect_sorted(result.features, "track_id", "tempo", "key") == [
        ("a", 99.0, None)
    ]
    assert collect_sorted(result.unreadable_checkpoints) == [(1, LATER_FETCHED_AT)]
    with pytest.raises(FileNotFoundError):
        features.upsert_feature_checkpoints(
            spark, features_path + ".gone", checkpoints_path, output
        )
