SELECT count(DISTINCT id) AS unique_tracks, count(DISTINCT track_id) AS existing,
    unique_tracks - existing AS remaining, ceil(remaining / 100)::BIGINT AS batches
FROM tracks LEFT JOIN audio_features ON track_id = id
