SELECT nullif(id, '') AS id, nullif(name, '') AS name, nullif(artist, '') AS artist,
    nullif(album, '') AS album, added_at, duration_ms, popularity, nullif(isrc, '') AS isrc
FROM tracks
