SELECT release_date[1:4] AS year, count(DISTINCT id) AS track_count,
    (30 * count(DISTINCT id) // max(count(DISTINCT id)) OVER ())::INT AS bar_len
FROM tracks
WHERE release_date IS NOT NULL
GROUP BY year
