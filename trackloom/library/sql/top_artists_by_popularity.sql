WITH artists AS (
    SELECT artist, count(DISTINCT id) AS tracks,
        (20 * sum(popularity) + count(popularity)) // (2 * count(popularity)) / 10
            AS avg_popularity,
        (sum(duration_ms) + 300 * count(duration_ms)) // (600 * count(duration_ms)) / 100
            AS avg_duration_min
    FROM tracks
    GROUP BY artist
    HAVING count(DISTINCT id) >= 10
)
SELECT (row_number() OVER (ORDER BY avg_popularity DESC NULLS LAST, artist))::INT AS ordinal, *
FROM artists
QUALIFY ordinal <= 20
