"""Tests for reports against hand-computed results, covering ties, nulls and boundary values."""

import json

import pytest

from tests.support import (
    LATER_FETCHED_AT,
    entry,
    item,
    page,
    make_raw_page,
    collect_sorted,
    write_data_folder,
)
from trackloom.named_queries import discover_queries

MINUTE = 60_000


@pytest.fixture
def result(spark, tmp_path):
    def run_query(query_name, **tables):
        return collect_sorted(
            discover_queries()[query_name](spark, write_data_folder(tmp_path, tables))
        )

    return run_query


def test_library_stats_counts_each_variant_once(result):
    variants = [
        entry(
            "p", "a", artist_id="x", duration_ms=3_600_000, explicit=True, popularity=n
        )
        for n in (1, 2)
    ]
    tracks = [
        *variants,
        *variants,
        entry("q", "b", duration_ms=59_999, popularity=0),
        entry("q", "c", popularity=2),
    ]
    assert result("library_stats", tracks=tracks) == [
        (3, 1, 0, 7_259_999, 7_259_999 / 3, 59_999, 3_600_000, 1.3, 2, 66.7)
        + ("2h 0m", "40:19", "0:59", "1:00:00")
    ]


def test_source_profile_orders_release_dates_lexicographically(result):
    tracks = [
        entry(
            "p",
            "a",
            artist="X",
            popularity=1,
            duration_ms=60_300,
            release_date="n/a",
            explicit=True,
        ),
        entry("p", "a", artist="x", popularity=4, release_date=""),
        entry("p", "b", album="A", release_date="1999"),
        entry("q", "c"),
    ]
    assert result("source_profile", tracks=tracks) == [
        ("p", 3, 2, 2, 1, 2.5, 2.5, 1.01, "", "n/a", 33.33),
        ("q", 1, 1, 0, 0, None, None, None, None, None, 0.0),
    ]


def test_feature_profile_thresholds_are_exclusive(result):
    score_columns = [
        "energy",
        "danceability",
        "valence",
        "acousticness",
        "instrumentalness",
    ]
    features = [
        {
            "track_id": "a",
            "tempo": 100.0,
            "key": 5,
            "mode": 1,
            **dict(zip(score_columns, [0.7, 0.7, 0.6, 0.7, 0.5])),
        },
        {
            "track_id": "b",
            "tempo": 121.5,
            "key": -1,
            "mode": 0,
            **dict(zip(score_columns, [0.8, 0.9, 0.3, 1.0, 0.6])),
        },
        {"track_id": "c"},
    ]
    assert result(
        "feature_profile",
        tracks=[entry("p", t) for t in "aabbcd"],
        audio_features=features,
    ) == [
        (110.8, 110.75, 100.0, 121.5, 0.75, 40.0, 0.8, 40.0, 0.45, 0.0, 40.0)
        + (0.85, 40.0, 0.55, 40.0, -1, 40.0)
    ]


def test_artist_concentration_counts_ties_beyond_row_limit(result):
    tracks = [entry("p", f"t{n}", artist=f"A{n:02d}") for n in range(60)] + [
        entry("p", t) for t in "aabcd"
    ]
    rows = result("artist_concentration", tracks=tracks)
    assert rows[:2] + rows[49:] == [
        (1, None, 4, 6.25),
        (2, "A00", 1, 100.0),
        (50, "A48", 1, 100.0),
    ]


def test_artist_weights_requires_two_tracks_and_sorts_nulls_last(result):
    tracks = [
        entry("p", t, artist=artist) for artist in (None, "b", "B") for t in "xxy"
    ]
    tracks += [entry("p", "z", artist="solo")] * 9 + [entry("q", "x", artist="B")]
    assert result("artist_weights", tracks=tracks) == [
        ("p", 1, "B", 2, 3, 1.5, 2),
        ("p", 2, "b", 2, 3, 1.5, 2),
        ("p", 3, None, 2, 3, 1.5, 2),
    ]


def test_duration_by_decade_does_not_flag_value_at_outlier_threshold(result):
    def make_entries(date, *durations):
        return [
            entry("p", "a", release_date=date, duration_ms=duration)
            for duration in durations
        ]

    typical_durations = [0, MINUTE, 2 * MINUTE, 3 * MINUTE]
    tracks = make_entries(
        "1999-12", *typical_durations, 6 * MINUTE, None
    ) + make_entries("2000", *typical_durations, 6 * MINUTE + 1)
    assert result(
        "duration_by_decade",
        tracks=tracks + make_entries("0000", 1) + make_entries(None, 1),
    ) == [
        (1990, 5, 1.0, 2.0, 3.0, 0.0, 6.0, 0),
        (2000, 5, 1.0, 2.0, 3.0, 0.0, 3.0, 1),
    ]


def test_merge_preview_truncates_only_top_weighted_names(result):
    tracks = [
        entry("playlist_1", "b", name="n" * 41, artist="r" * 25),
        entry("playlist_1", "a"),
    ]
    assert result("merge_preview", tracks=[*tracks, entry("other", "a", name="z")]) == [
        ("merged", 1, "b", "n" * 41, "r" * 25, 1, 33.3),
        ("merged", 2, "a", "z", None, 2, 33.3),
        ("top_weighted", 1, "b", "n" * 40 + "...", "r" * 25, 1, 33.3),
        ("top_weighted", 2, "a", None, None, 1, 33.3),
    ]


def test_missing_pages_lists_only_offsets_below_max_total(result):
    lines = [
        {"line_no": n, "line_text": text}
        for n, text in enumerate([" p\t", "p", "P", "#q"])
    ]
    pages = [
        page(1, "p", 0, [], total=150),
        page(2, "p", 0, [], total=300),
        make_raw_page(3, "p", 100, None),
    ]
    assert result("missing_pages", manifest_lines=lines, playlist_pages=pages) == [
        ("P", 0, None, "absent"),
        ("p", 100, 300, "unreadable"),
        ("p", 200, 300, "absent"),
    ]


def test_snapshot_status_distinguishes_complete_and_partial_files(result):
    bodies = {
        "playlist_a.json": json.dumps([item("t"), None, item("")]),
        "playlist_b.json": json.dumps(
            {"tracks": [item("t")] * 2, "next_offset": 7, "error": "429"}
        ),
        "playlist_c.json": json.dumps(
            {"tracks": [], "next_offset": None, "complete": False}
        ),
        "Playlist_d.json": json.dumps({"complete": True, "error": "lost"}),
    }
    snapshots = [{"file_name": name, "body": body} for name, body in bodies.items()]
    assert result("snapshot_status", playlist_snapshots=snapshots) == [
        ("Playlist_d.json", None, "unreadable", 0, 0, 0, None),
        ("playlist_a.json", "a", "complete", 3, 1, None, None),
        ("playlist_b.json", "b", "partial", 2, 2, 7, "429"),
        ("playlist_c.json", "c", "partial", 0, 0, 0, None),
    ]


def test_catalog_duplicates_uses_latest_names(result):
    tracks = [
        entry("p", "a", name=name, artist="Old", artist_id="x")
        for name in ("b", "B", None)
    ]
    tracks += [
        entry(
            "p", "single", artist="Renamed", artist_id="x", fetched_at=LATER_FETCHED_AT
        )
    ]
    tracks += [
        entry("p", "b", name="Gone", artist_id="y"),
        entry("q", "b", artist_id="y", fetched_at=LATER_FETCHED_AT),
    ]
    tracks += [entry("p", "no artist")] * 2
    assert result("catalog_duplicates", tracks=tracks) == [
        ("a", "B", "Renamed", 3),
        ("b", None, None, 2),
    ]


GENRES = [
    {"artist_id": "x", "genres": ["rock", None, "rock"]},
    {"artist_id": "x", "genres": ["Rock", "rock"]},
    {"artist_id": "y", "genres": ["rock"]},
    {"artist_id": "z", "genres": None},
]


def test_genre_counts_includes_each_entry_once_per_genre(result):
    tracks = [
        entry("p", t, artist_id=a) for t, a in [*zip("aaab", "xxyz"), ("c", None)]
    ]
    assert result("genre_counts", tracks=tracks, artist_genres=GENRES) == [
        ("Rock", 2, 1, 1),
        ("rock", 3, 1, 2),
    ]


def test_playlist_musical_dna_weights_duplicates_and_breaks_genre_ties(result):
    tracks = [entry("p", t, artist_id="x") for t in "aabc"] + [
        entry("q", "c", artist_id="z")
    ]
    features = [
        {"track_id": "a", "tempo": 90.0},
        {"track_id": "b", "tempo": 0.0, "energy": 0.5},
    ]
    assert result(
        "playlist_musical_dna",
        tracks=tracks,
        audio_features=features,
        artist_genres=GENRES,
    ) == [
        ("p", 4, 3, 60.0, 0.5, None, None, "Rock", 4),
        ("q", 1, 0, None, None, None, None, None, 0),
    ]


def test_weight_outliers_threshold_is_exclusive(result):
    def make_entries(playlist, *weights):
        return [
            entry(playlist, f"t{i}")
            for i, weight in enumerate(weights)
            for _ in range(weight)
        ]

    tracks = (
        make_entries("on", 1, 2, 2, 3, 4, 7)
        + make_entries("over", 1, 2, 2, 3, 4, 8)
        + make_entries("flat", 1)
    )
    assert result("weight_outliers", tracks=tracks) == [
        ("over", "t5", None, None, 8, 7.0, 8)
    ]


def test_duration_extremes_uses_name_from_entry_with_matching_duration(result):
    rows = [
        ("a", "cut", 5),
        ("a", None, 5),
        ("a", "full", 9),
        ("b", "b", 5),
        ("c", "c", 0),
        ("d", "d", None),
    ]
    tracks = [
        entry("p", track_id, name=name, duration_ms=duration)
        for track_id, name, duration in rows
    ]
    assert result("duration_extremes", tracks=tracks) == [
        ("longest", 1, "a", "full", None, 9),
        ("longest", 2, "b", "b", None, 5),
        ("shortest", 1, "a", "cut", None, 5),
        ("shortest", 2, "b", "b", None, 5),
    ]


def test_mood_map_assigns_boundary_values_to_lower_bin(result):
    feature_values = [
        (0.0, 0.5, 0.0),
        (0.05, 0.5, 90.0),
        (1.0, 0.51, None),
        (None, 0.5, 1.0),
    ]
    features = [
        {"track_id": str(values), **dict(zip(["energy", "valence", "tempo"], values))}
        for values in feature_values
    ]
    cells = result("mood_map", audio_features=features)
    assert len(cells) == 400 and [cell for cell in cells if cell[2]] == [
        (0, 9, 2, 45.0),
        (19, 10, 1, None),
    ]


def test_raw_features_preserves_nulls_and_unknown_fields(result):
    payload = {"tempo": None, "id": "other", "Extra": {"é": [1, None]}, "key": 3}
    bodies = [
        {"features": {"a": {"tempo": 1.0}, "b": {}, "c": None}},
        {"features": {"a": payload}},
    ]
    checkpoints = [
        {"checkpoint_id": n, "saved_at": LATER_FETCHED_AT, "body": json.dumps(b)}
        for n, b in enumerate(bodies)
    ]
    ((track_id, raw_json, *rest),) = result(
        "materialize_raw_features", feature_checkpoints=checkpoints
    )
    assert (track_id, json.loads(raw_json)) == ("a", payload)
    assert rest == ["Extra,id,key,tempo", *[None] * 6, 3, None, LATER_FETCHED_AT]
