SELECT id, name, artist, playlist_source, added_at, count(*) AS entries
FROM tracks
GROUP BY id, name, artist, playlist_source, added_at
QUALIFY sum(count(*)) OVER (PARTITION BY id) > 1
