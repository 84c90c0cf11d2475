-- uses: archived_items
SELECT playlist_source, item ->> '$.track.album.id' AS album_id,
    count(DISTINCT item ->> '$.track.id') AS saved_tracks,
    max(TRY_CAST(item ->> '$.track.album.total_tracks' AS INT)) AS total_tracks,
    CASE WHEN coalesce(total_tracks, 0) < 1 THEN 'unknown' WHEN total_tracks = 1 THEN 'single'
        WHEN saved_tracks >= total_tracks THEN 'full' ELSE 'picked' END AS coverage
FROM archived_items
WHERE (item ->> '$.track.id') <> '' AND album_id IS NOT NULL
GROUP BY playlist_source, album_id
