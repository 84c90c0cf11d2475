WITH loads AS (
    SELECT playlist_source, fetched_at, count(*) AS entries, count(DISTINCT id) AS unique_tracks,
        list({'id': id, 'added_at': added_at} ORDER BY id, added_at) AS contents
    FROM tracks
    GROUP BY playlist_source, fetched_at
)
SELECT * EXCLUDE (contents),
    nullif(min(fetched_at) OVER (PARTITION BY playlist_source, contents), fetched_at) AS copy_of
FROM loads
