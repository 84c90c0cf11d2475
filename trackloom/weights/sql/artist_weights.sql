WITH weights AS (SELECT playlist_source, artist, id, count(*) AS weight FROM tracks GROUP BY ALL)
SELECT playlist_source,
    (row_number() OVER (PARTITION BY playlist_source ORDER BY sum(weight) DESC, artist))::INT
        AS ordinal,
    artist, count(*) AS unique_tracks, sum(weight)::BIGINT AS total_weighted_entries,
    (200 * sum(weight) + count(*)) // (2 * count(*)) / 100 AS avg_weight_per_track,
    max(weight) AS highest_weight
FROM weights
GROUP BY playlist_source, artist
HAVING count(*) > 1
QUALIFY ordinal <= 50
