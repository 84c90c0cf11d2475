WITH artists AS (
    SELECT artist, count(DISTINCT id) AS tracks, count(*) AS entries, avg(popularity) AS avg_pop
    FROM tracks
    GROUP BY artist
), ranked AS (
    SELECT 'tracks' AS ranked_by,
        (row_number() OVER (ORDER BY tracks DESC, artist))::INT AS ordinal, *
    FROM artists
    UNION ALL
    SELECT 'entries', (row_number() OVER (ORDER BY entries DESC, artist))::INT, * FROM artists
)
SELECT * FROM ranked WHERE ordinal <= 20
