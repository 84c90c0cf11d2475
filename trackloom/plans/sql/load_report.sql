-- uses: playlist_fetch_states load_playlists
SELECT playlist_id, playlists.name, state, count(id) AS entries, count(DISTINCT id) AS unique_tracks
FROM playlist_fetch_states
LEFT JOIN playlists USING (playlist_id)
LEFT JOIN load_playlists ON playlist_source = playlist_id
GROUP BY ALL
