SELECT playlist_source, count(*) AS entries,
    if(playlist_id IS NULL, 'unknown_playlist', 'no_owner') AS reason
FROM tracks LEFT JOIN playlists ON playlist_id = playlist_source
WHERE owner_id IS NULL
GROUP BY ALL
