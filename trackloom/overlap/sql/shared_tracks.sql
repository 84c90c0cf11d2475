SELECT row_number() OVER (ORDER BY name, id, artist) AS ordinal,
    id, name, artist, 'https://music.example/track/' || id AS url
FROM tracks
GROUP BY id, name, artist
HAVING min(playlist_source) <> max(playlist_source)
