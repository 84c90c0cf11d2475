WITH ranked AS (
    SELECT count(DISTINCT id) AS x, row_number() OVER (ORDER BY count(DISTINCT id)) AS i,
        count(*) OVER () AS n
    FROM tracks
    WHERE artist_id IS NOT NULL
    GROUP BY artist_id
)
SELECT count(*) AS artists, sum((2 * i - n - 1) * x) / (count(*) * sum(x)) AS gini FROM ranked
