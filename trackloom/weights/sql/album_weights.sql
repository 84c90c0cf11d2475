WITH weights AS (SELECT album_id, id, count(*) AS weight FROM tracks GROUP BY ALL)
SELECT album_id, count(*) AS unique_tracks, count(*) FILTER (weight > 1) AS repeated_tracks,
    min(weight) AS min_weight, max(weight) AS max_weight
FROM weights
WHERE album_id IS NOT NULL
GROUP BY album_id
