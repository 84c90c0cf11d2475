-- uses: listed_playlists
SELECT *,
    (SELECT count(*) FROM playlist_pages p WHERE p.playlist_id = l.playlist_id) AS landed_pages,
    'playlist_' || playlist_id || '.json' IN (SELECT file_name FROM playlist_snapshots)
        AS has_snapshot
FROM listed_playlists l
