SELECT count(*) AS total_entries, count(DISTINCT id) AS unique_tracks,
    count(DISTINCT artist) AS unique_artists, count(DISTINCT album) AS unique_albums,
    (200 * sum(popularity) + count(popularity)) // (2 * count(popularity)) / 100 AS avg_popularity,
    (sum(duration_ms) + 300 * count(duration_ms)) // (600 * count(duration_ms)) / 100
        AS avg_duration_min,
    min(release_date) AS oldest_track, max(release_date) AS newest_track
FROM tracks
