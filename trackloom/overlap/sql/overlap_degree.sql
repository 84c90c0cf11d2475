WITH reach AS (
    SELECT count(DISTINCT playlist_source) AS playlist_count,
        (SELECT count(DISTINCT playlist_source) FROM tracks) AS all_playlists
    FROM tracks
    GROUP BY id, name, artist
)
SELECT playlist_count, count(*) AS track_count,
    CASE playlist_count WHEN 1 THEN 'Only in one playlist'
        WHEN all_playlists THEN 'In ALL playlists'
        ELSE 'In ' || playlist_count || ' playlists' END AS description
FROM reach
WHERE all_playlists > 1
GROUP BY ALL
