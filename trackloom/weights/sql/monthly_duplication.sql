SELECT playlist_source, date_trunc('month', added_at)::DATE AS month,
    count(*) AS entries, count(DISTINCT id) AS unique_tracks,
    (200 * entries + unique_tracks) // (2 * unique_tracks) / 100 AS duplication_ratio
FROM tracks
GROUP BY playlist_source, month
