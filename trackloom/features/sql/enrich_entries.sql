SELECT t.* EXCLUDE (fetched_at),
    f.* EXCLUDE (track_id, fetched_at) RENAME (duration_ms AS feature_duration_ms)
FROM tracks t JOIN audio_features f ON f.track_id = t.id
