-- uses: dated_entries
SELECT decade, count(DISTINCT id) AS unique_tracks, count(*) AS total_occurrences,
    (200 * sum(popularity) + count(popularity)) // (2 * count(popularity)) / 100 AS avg_popularity,
    (sum(duration_ms) + 300 * count(duration_ms)) // (600 * count(duration_ms)) / 100
        AS avg_duration_min
FROM dated_entries
GROUP BY decade
