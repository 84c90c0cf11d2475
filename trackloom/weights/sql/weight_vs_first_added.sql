-- uses: playlist_weights
SELECT date_trunc('month', first_added)::DATE AS first_month, count(*) AS track_count,
    count(*) FILTER (weight > 1) AS repeated_tracks,
    avg(weight) AS avg_weight, max(weight) AS max_weight
FROM playlist_weights
WHERE first_added IS NOT NULL
GROUP BY first_month
