"""Explicit schemas for all inputs. Nothing is inferred, so an id like ``007`` stays a string."""

# An entry's track attributes other than the id. Any of them may differ between entries.
TRACK_METADATA = (
    "name",
    "artist",
    "artist_id",
    "album",
    "album_id",
    "release_date",
    "duration_ms",
    "popularity",
    "explicit",
    "isrc",
)

# The columns of an entry that come from the playlist item.
ITEM_COLUMNS = ("id", *TRACK_METADATA, "added_at")
ITEM_FIELDS = """
    id STRING, name STRING, artist STRING, artist_id STRING, album STRING, album_id STRING,
    release_date STRING, duration_ms INT, popularity INT, explicit BOOLEAN, isrc STRING,
    added_at TIMESTAMP_NTZ
"""

ENTRIES = f"{ITEM_FIELDS}, playlist_source STRING, fetched_at TIMESTAMP_NTZ"

# Entries loaded from pages also store their position, so that a newer page can replace them.
STORED_ENTRIES = f"{ENTRIES}, position BIGINT"

# The audio features that the service reports for a track.
MEASURES = {
    "danceability": "DOUBLE",
    "energy": "DOUBLE",
    "key": "INT",
    "loudness": "DOUBLE",
    "mode": "INT",
    "speechiness": "DOUBLE",
    "acousticness": "DOUBLE",
    "instrumentalness": "DOUBLE",
    "liveness": "DOUBLE",
    "valence": "DOUBLE",
    "tempo": "DOUBLE",
    "duration_ms": "INT",
    "time_signature": "INT",
}
MEASURE_FIELDS = ", ".join(
    f"{name} {data_type}" for name, data_type in MEASURES.items()
)

FEATURES = f"track_id STRING, {MEASURE_FIELDS}, fetched_at TIMESTAMP_NTZ"

# Streamed features also record their source response, so that an older one cannot overwrite them.
STORED_FEATURES = f"{FEATURES}, batch_id BIGINT, answer_no INT"

FEATURE_BATCHES = f"""
    batch_id BIGINT, fetched_at TIMESTAMP_NTZ, http_status INT, ids ARRAY<STRING>,
    audio_features ARRAY<STRUCT<id STRING, {MEASURE_FIELDS}>>
"""

FEATURE_CHECKPOINTS = "checkpoint_id BIGINT, saved_at TIMESTAMP_NTZ, body STRING"

MANIFEST_LINES = "line_no BIGINT, line_text STRING"

PAGES = """
    page_id BIGINT, playlist_id STRING, page_offset BIGINT, fetched_at TIMESTAMP_NTZ, body STRING
"""

SNAPSHOTS = "file_name STRING, body STRING"

RAW_ITEMS = (
    "id BIGINT, playlist_source STRING, raw_json STRING, fetched_at TIMESTAMP_NTZ"
)

PLAYLISTS = """
    playlist_id STRING, name STRING, description STRING, owner_id STRING, is_public BOOLEAN,
    collaborative BOOLEAN, followers BIGINT
"""

ARTIST_GENRES = "artist_id STRING, genres ARRAY<STRING>, followers BIGINT"

PROGRESS_NOTES = """
    target_no BIGINT, playlist_id STRING, tracks_added BIGINT, complete BOOLEAN, error STRING,
    saved_at TIMESTAMP_NTZ
"""
