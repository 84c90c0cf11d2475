SELECT count(*) AS total_entries, count(DISTINCT id) AS unique_tracks,
    count(DISTINCT artist_id) AS unique_artists, count(DISTINCT album_id) AS unique_albums,
    (sum(duration_ms) + 180000) // 360000 / 10 AS total_hours,
    (20 * sum(popularity) + count(popularity)) // (2 * count(popularity)) / 10 AS avg_popularity
FROM tracks
