WITH artists AS (
    SELECT artist, count(DISTINCT id) AS track_count,
        sum(count(DISTINCT id)) OVER (ORDER BY count(DISTINCT id) DESC) AS held,
        sum(count(DISTINCT id)) OVER () AS total
    FROM tracks
    GROUP BY artist
)
SELECT (row_number() OVER (ORDER BY track_count DESC, artist))::INT AS ordinal, artist, track_count,
    (20000 * held + total) // (2 * total) / 100 AS cumulative_percent
FROM artists
QUALIFY ordinal <= 50
