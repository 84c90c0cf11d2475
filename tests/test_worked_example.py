"""Test reports against hand-computed results for an eight-entry dataset.

Similar reports aggregate at different grains: entry, track ID, or track ID and name. To expose
the differences, t1 has been renamed and the popularity of t2 has drifted.
"""

from datetime import date, datetime

import pytest

from tests.support import entry, make_df, collect_sorted
from trackloom.library import artists, catalog, summary
from trackloom.merge import dedup, parts
from trackloom.overlap import pairs, tracks
from trackloom.weights import favorites, timeline

ROWS = [
    ("p1", "t1", "Alpha", "Ann", 50, datetime(2020, 1, 1)),
    ("p1", "t1", "Alpha", "Ann", 50, datetime(2020, 1, 5)),
    ("p1", "t2", "Beta", "Bo", 10, datetime(2020, 4, 1)),
    ("p1", "t3", "Beta", None, None, None),
    ("p2", "t1", "Alpha (Live)", "Ann", 50, datetime(2021, 3, 1)),
    ("p2", "t2", "Beta", "Bo", 11, datetime(2021, 4, 1)),
    ("p2", "t4", "Alpha - Remastered", "Ann", 70, datetime(2021, 5, 1)),
    ("p3", "t5", "alpha", "Cy", 0, datetime(2022, 1, 1)),
]


@pytest.fixture(scope="module")
def entries(spark):
    rows = [
        entry(
            playlist,
            track_id,
            name=name,
            artist=artist,
            artist_id=artist,
            popularity=popularity,
            added_at=added_at,
        )
        for playlist, track_id, name, artist, popularity, added_at in ROWS
    ]
    return make_df(spark, "tracks", rows)


def test_total_row_counts_tracks_once_and_ingest_summary_once_per_playlist(entries):
    assert collect_sorted(summary.source_summary(entries).drop("is_total")) == [
        ("TOTAL", 8, 5, 3, 37.5),
        ("p1", 4, 3, 1, 25.0),
        ("p2", 3, 3, 0, 0.0),
        ("p3", 1, 1, 0, 0.0),
    ]
    assert collect_sorted(summary.ingest_summary(entries)) == [(3, 8, 7)]


def test_track_lists_count_renamed_track_separately_per_name(entries):
    reach_df = tracks.track_reach(entries)
    assert collect_sorted(favorites.duplicated_tracks(reach_df), "id", "weight") == [
        ("t1", 2),
        ("t2", 2),
    ]
    assert collect_sorted(tracks.shared_tracks(reach_df), "id") == [("t2",)]
    assert collect_sorted(tracks.overlap_degree(reach_df, entries)) == [
        (1, 5, "Only in one playlist"),
        (2, 1, "In 2 playlists"),
    ]


def test_overlap_counts_use_track_id_only(entries):
    assert collect_sorted(tracks.overlap_classes(entries, "p1")) == [(1, 2, 2)]
    assert collect_sorted(pairs.pair_sizes(entries, "p1", "p2")) == [(3, 3, 2, 1, 1)]


def test_deduplication_keeps_latest_entry_of_first_sorted_name(entries):
    deduped_df = dedup.dedup_tracks(entries)
    assert collect_sorted(deduped_df, "id", "name", "popularity", "added_at")[:2] == [
        ("t1", "Alpha", 50, datetime(2020, 1, 5)),
        ("t2", "Beta", 11, datetime(2021, 4, 1)),
    ]
    assert collect_sorted(dedup.dedup_tracks(deduped_df)) == collect_sorted(deduped_df)
    assert collect_sorted(
        dedup.dedup_tracks(entries.union(entries).repartition(5))
    ) == collect_sorted(deduped_df)


def test_merge_keeps_remasters_and_orders_by_code_point(entries):
    plan_df = parts.plan_merge(entries, "Mix", part_size=2)
    assert collect_sorted(plan_df, "ordinal", "id", "part_no") == [
        (1, "t1", 1),
        (2, "t4", 1),
        (3, "t2", 2),
        (4, "t3", 2),
        (5, "t5", 3),
    ]


def test_metadata_drift_lists_changed_columns(entries):
    drift = collect_sorted(catalog.metadata_drift(entries))
    assert drift == [("t1", 2, 3, "name"), ("t2", 2, 2, "popularity")]


def test_metadata_drift_detects_value_moved_between_columns(spark):
    entries_df = make_df(
        spark, "tracks", [entry("p", "t", name="x"), entry("p", "t", artist="x")]
    )
    assert collect_sorted(catalog.metadata_drift(entries_df)) == [
        ("t", 2, 2, "name,artist")
    ]


def test_duplication_cutoff_is_next_month_with_entries(entries):
    assert collect_sorted(timeline.duplication_cutoff(entries)) == [
        ("p1", date(2020, 1, 1), date(2020, 4, 1)),
        ("p2", None, None),
        ("p3", None, None),
    ]


def test_artist_gini_matches_hand_computed_value(entries):
    assert collect_sorted(artists.artist_gini(entries)) == [
        (3, pytest.approx(4 / (2 * 3 * 4)))
    ]
