"""Generators for a small dataset of edge cases.

All data is synthetic, and the malformed JSON is intentional. Values are sampled from short lists
so that ties, nulls and duplicates occur in every combination.
"""

import json
import random
from datetime import datetime

from tests.support import (
    FETCHED_AT,
    LATER_FETCHED_AT,
    make_batch,
    entry,
    item,
    note,
    page,
    make_raw_page,
)

TEXTS = [
    None,
    "",
    " ",
    "Alpha",
    "alpha",
    " Alpha ",
    "#1 VELMO",
    "Café",
    "Cafe\u0301",
    "\uff5e wide",
    "\U0001f3b5" * 41,
    'say "hi", 100%_\\',
    "two\nlines\r\nand\ra\ttab",
    "null",
    "name",
    "x" * 5000,
]
RELEASE_DATES = [
    None,
    "",
    "0000",
    "0000-00-00",
    "n/a",
    "19??",
    "199",
    " 1990",
    "+199",
    "0007",
]
RELEASE_DATES += ["1989", "1990-06", "1999-12-31", "2025-11-21", "١٩٩٠"]
DURATIONS = [
    None,
    0,
    9_999,
    10_000,
    59_999,
    200_000,
    200_001,
    600_000,
    600_001,
    2_000_000_000,
]
TIMES = [
    None,
    datetime(1970, 1, 1),
    datetime(1969, 12, 31, 23, 59, 59, 999_999),
    datetime(2020, 1, 31, 23, 59, 59, 999_999),
    datetime(2020, 2, 1),
    datetime(2021, 3, 14, 2, 30),
    datetime(2021, 3, 14, 3, 10, 0, 1),
]
TRACK_IDS = [f"t{n}" for n in range(30)] + [
    "T1",
    " ",
    "7a",
    "8b",
    "music:track:t1",
    "music:x",
]
ARTIST_IDS = [None, "", "a1", "a2", "A2", "a3"]
ALBUM_IDS = [None, "", "b1", "b2", "b3"]
PLAYLIST_IDS = [
    "playlist_1",
    "playlist_2",
    "007",
    "7",
    "TOTAL",
    "whole",
    "holed",
    "emptied",
]
SCORES = [None, 0.0, 0.125, 0.4, 0.5, 0.6, 0.7, 0.701, 1.0]
TEMPOS = [None, 0.0, 79.999, 80.0, 99.5, 100.0, 120.0, 140.05, 160.0, 200.0]
BROKEN_JSON = [
    "",
    "null",
    "7",
    "{",
    '{"items":[',
    '{"items":[]} and more',
    "{'items':[]}",
]


def generate_edge_case_tables(seed=0):
    choice = random.Random(seed).choice
    return {
        "tracks": _generate_entries(choice),
        "audio_features": [
            {
                "track_id": track_id,
                "fetched_at": choice([FETCHED_AT, LATER_FETCHED_AT]),
                **_generate_measures(choice),
            }
            for track_id in [*TRACK_IDS[10:], "no entries"]
        ],
        "playlists": [
            {
                "playlist_id": playlist_id,
                "owner_id": choice([None, "", "ann", "ann", "Ann"]),
            }
            for playlist_id in [*PLAYLIST_IDS[:-1], "copy 0", "copy 1", "no entries"]
        ],
        "artist_genres": [
            {"artist_id": choice(ARTIST_IDS[1:]), "genres": genres}
            for genres in (
                None,
                [],
                [None],
                ["pop", "pop"],
                ["Pop", "pop ", ""],
                ["rock", "pop"],
            )
        ],
        "manifest_lines": _generate_manifest_lines(),
        "playlist_pages": _generate_pages(choice),
        "playlist_snapshots": _generate_snapshots(choice),
        "raw_playlist_items": _generate_raw_items(choice),
        "feature_batches": _generate_batches(choice),
        "feature_checkpoints": _generate_checkpoints(choice),
        "write_progress": [note(1, 7), note(1, 3, False), note(1, 7), note(2, 5, True)],
    }


def _generate_entries(choice):
    rows = [
        entry(
            choice(PLAYLIST_IDS),
            choice(TRACK_IDS[: choice([2, 12, len(TRACK_IDS)])]),
            name=choice(TEXTS[: choice([2, len(TEXTS)])]),
            artist=choice(TEXTS[: choice([2, len(TEXTS)])]),
            artist_id=choice(ARTIST_IDS),
            album=choice(TEXTS[: choice([2, len(TEXTS)])]),
            album_id=choice(ALBUM_IDS),
            release_date=choice(RELEASE_DATES),
            duration_ms=choice(DURATIONS),
            popularity=choice([None, 0, 2, 50, 80, 81, 100]),
            explicit=choice([None, False, True]),
            isrc=choice([None] * 6 + ["", f"code {choice(range(25))}"]),
            added_at=choice(TIMES),
            fetched_at=choice(TIMES[-2:]),
        )
        for _ in range(400)
    ]
    overlapping_playlist_rows = [
        entry(f"copy {n}", f"c{n // 2 * 3 + position}")
        for n in range(6)
        for position in range(9)
    ]
    return rows + rows[:40] + overlapping_playlist_rows


def _generate_measures(choice):
    score_columns = [
        "danceability",
        "energy",
        "speechiness",
        "acousticness",
        "instrumentalness",
    ]
    return {
        **{
            column: choice(SCORES) for column in [*score_columns, "liveness", "valence"]
        },
        "tempo": choice(TEMPOS),
        "loudness": choice([None, -60.0, -7.5, -3.25, 0.0]),
        "key": choice([None, -1, 0, 11]),
        "mode": choice([None, 0, 1]),
        "duration_ms": choice(DURATIONS),
        "time_signature": choice([None, 3, 4]),
    }


def _randomly_omit_fields(choice, fields):
    """Return a copy of ``fields`` with random entries omitted or set to null."""
    field_states = {name: choice(["absent", "null"] + ["kept"] * 6) for name in fields}
    return {
        name: value if field_states[name] == "kept" else None
        for name, value in fields.items()
        if field_states[name] != "absent"
    }


def _generate_item(choice):
    artist = _randomly_omit_fields(
        choice, {"id": choice(ARTIST_IDS), "name": choice(TEXTS)}
    )
    album = {
        "id": choice(ALBUM_IDS),
        "name": choice(TEXTS),
        "release_date": choice(RELEASE_DATES),
        "total_tracks": choice([0, 1, 2, 12]),
        "images": choice(
            [[], [None], [{"width": 64, "url": choice(TEXTS), "height": None}]]
        ),
    }
    track = {
        "id": choice([*TRACK_IDS, ""]),
        "ID": "of another case",
        "name": choice(TEXTS),
        "artists": choice([[], [None, artist], [artist], [artist, artist]]),
        "album": _randomly_omit_fields(choice, album),
        "duration_ms": choice(DURATIONS),
        "popularity": choice([0, 100]),
        "explicit": choice([False, True]),
        "external_ids": _randomly_omit_fields(choice, {"isrc": choice(["", "code 1"])}),
        "preview_url": choice(TEXTS),
        "linked_from": {"id": choice(TRACK_IDS)},
    }
    added_at = choice(["", "unknown", "2021-02-30T00:00:00Z", "2021-03-14T02:30:00Z"])
    playlist_item = {
        "added_at": added_at,
        "added_by": {"id": "ann"},
        "track": _randomly_omit_fields(choice, track),
    }
    return choice(
        [None, {"track": {}}] + [_randomly_omit_fields(choice, playlist_item)] * 10
    )


def _generate_items(choice, count):
    return [_generate_item(choice) for _ in range(count)]


def _generate_manifest_lines():
    lines = [
        "",
        "# whole",
        "  # 7",
        "\u00a0whole\t\r",
        "whole",
        "WHOLE",
        "holed # remark",
    ]
    lines += [
        "\u3000",
        "007",
        "holed",
        "emptied",
        "overlapping",
        "no total",
        "late start",
    ]
    lines += ["broken", "never fetched"]
    lines += ["final", "bare", "partial", "short", "long", "no pages", "cut"]
    return [{"line_no": 2 * n, "line_text": text} for n, text in enumerate(lines)]


def _generate_pages(choice):
    page_specs = [
        ("whole", 0, 100, 120, FETCHED_AT),
        ("whole", 100, 30, 130, FETCHED_AT),
        ("whole", 100, 25, 125, LATER_FETCHED_AT),
        ("whole", 100, 10, 110, FETCHED_AT),
        ("007", 0, 5, 5, FETCHED_AT),
        ("007", 0, 5, 5, FETCHED_AT),
        ("7", 0, 3, 3, FETCHED_AT),
        ("holed", 0, 100, 401, FETCHED_AT),
        ("holed", 200, 50, 250, FETCHED_AT),
        ("emptied", 0, 0, 0, FETCHED_AT),
        ("overlapping", 0, 62, 124, FETCHED_AT),
        ("overlapping", 50, 74, 124, LATER_FETCHED_AT),
        ("overlapping", 10**12, 2, None, LATER_FETCHED_AT),
        ("no total", 300, 4, None, FETCHED_AT),
        ("late start", 1, 4, 5, FETCHED_AT),
        ("final", 0, 4, 4, LATER_FETCHED_AT),
        ("partial", 2, 6, 8, FETCHED_AT),
        ("short", 0, 8, 8, FETCHED_AT),
        ("long", 0, 8, 8, FETCHED_AT),
        ("cut", 0, 3, 3, FETCHED_AT),
    ]
    pages = [
        page(n, playlist_id, offset, _generate_items(choice, count), total, fetched_at)
        for n, (playlist_id, offset, count, total, fetched_at) in enumerate(page_specs)
    ]
    wrong_schema_bodies = [
        '[{"items":[]}]',
        '{"items":{}}',
        '{"items":null,"total":900}',
    ]
    for body in [None, *BROKEN_JSON, *wrong_schema_bodies]:
        for playlist_id, offset in (("broken", 0), ("holed", 100), ("whole", 0)):
            pages.append(
                make_raw_page(len(pages), playlist_id, offset, body, LATER_FETCHED_AT)
            )
    return pages


def _generate_snapshots(choice):
    snapshots = {
        "playlist_final.json": {
            "tracks": _generate_items(choice, 9),
            "complete": True,
            "next_offset": 2,
        },
        "playlist_bare.json": _generate_items(choice, 6),
        "playlist_partial.json": {
            "tracks": _generate_items(choice, 4),
            "next_offset": 4,
            "error": " 429 ",
        },
        "playlist_short.json": {
            "tracks": _generate_items(choice, 2),
            "next_offset": 4,
            "complete": False,
        },
        "playlist_long.json": {"tracks": _generate_items(choice, 7), "next_offset": 3},
        "playlist_no pages.json": {
            "tracks": _generate_items(choice, 3),
            "next_offset": 3,
        },
        "playlist_007.json": {
            "tracks": _generate_items(choice, 3),
            "next_offset": None,
        },
        "playlist_holed.json": [],
        "playlist_whole.json": {
            "complete": True,
            "next_offset": 100,
            "error": "no tracks",
        },
        "playlist_playlist_x.json.json": {"tracks": []},
        "playlist_.json": [item("t1")],
        "Playlist_broken.json": [item("t1")],
    }
    bodies = {
        name: " " + json.dumps(snapshot, indent=1)
        for name, snapshot in snapshots.items()
    }
    bodies["playlist_cut.json"] = bodies["playlist_final.json"][:-1]
    bodies["playlist_late start.json"] = bodies["playlist_bare.json"][:-1]
    return [{"file_name": name, "body": body} for name, body in bodies.items()]


def _generate_raw_items(choice):
    payloads = [
        json.dumps(_generate_item(choice), ensure_ascii=choice([False, True]))
        for _ in range(150)
    ]
    valid_json = json.dumps(
        item("t1", name="Alpha", artists=[{"id": "a1"}], album={"id": "b1"})
    )
    payloads += [
        *payloads[:10],
        *BROKEN_JSON,
        valid_json[:-1],
        valid_json + "}",
        valid_json + valid_json,
        f"[{valid_json}]",
        "{}",
    ]
    payloads.append(
        '{"is_local": true, "is_local": true, "track": {"id": "t2", "name": "Twice"}}'
    )
    return [
        {
            "id": n,
            "playlist_source": choice(["007", "new"]),
            "raw_json": payload,
            "fetched_at": FETCHED_AT,
        }
        for n, payload in enumerate(payloads)
    ]


def _generate_batches(choice):
    def generate_response_item():
        return choice(
            [
                None,
                {},
                {"id": "another", **_generate_measures(choice)},
                _generate_measures(choice),
            ]
        )

    requested_ids = [None, "no entries", "unknown", *TRACK_IDS[5:15]]
    return [
        make_batch(
            n,
            [choice(requested_ids) for _ in range(choice([0, 8, 8]))],
            choice(
                [None]
                + [[generate_response_item() for _ in range(choice([3, 8, 8, 9]))]] * 4
            ),
            choice([FETCHED_AT, LATER_FETCHED_AT]),
            choice([None, 200, 200, 429]),
        )
        for n in range(14)
    ]


def _generate_checkpoints(choice):
    def generate_features():
        candidates = [
            None,
            {},
            {"id": "another"},
            {"tempo": 120},
            _randomly_omit_fields(choice, _generate_measures(choice)),
        ]
        return {
            choice(["", "unknown", *TRACK_IDS[5:15]]): choice(candidates)
            for _ in range(6)
        }

    bodies = [
        json.dumps({"features": generate_features()}, indent=choice([None, 2]))
        for _ in range(10)
    ]
    bodies += [
        bodies[0][:-1],
        *BROKEN_JSON,
        "{}",
        '{"features": {}}',
        '{"features": [{"key": 1}]}',
    ]
    return [
        {
            "checkpoint_id": n,
            "saved_at": choice([FETCHED_AT, LATER_FETCHED_AT]),
            "body": body,
        }
        for n, body in enumerate(bodies)
    ]
