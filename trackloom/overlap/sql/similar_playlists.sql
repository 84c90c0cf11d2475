WITH members AS (
    SELECT playlist_source, id, count(*) OVER (PARTITION BY playlist_source) AS size
    FROM tracks
    GROUP BY playlist_source, id
)
SELECT a.playlist_source AS playlist_a, b.playlist_source AS playlist_b,
    a.size AS a_unique, b.size AS b_unique, count(*) AS in_both,
    count(*) / (a.size + b.size - count(*)) AS jaccard
FROM members a JOIN members b ON a.id = b.id AND a.playlist_source < b.playlist_source
GROUP BY a.playlist_source, b.playlist_source, a.size, b.size
HAVING count(*) >= 5 AND 3 * count(*) >= a.size + b.size
