SELECT 'track' AS entity, id, name, artist_id, album_id, NULL::VARCHAR AS release_date, duration_ms,
    popularity, explicit, isrc, count(*) OVER (PARTITION BY id) AS entries
FROM tracks
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY fetched_at DESC, name, artist_id, album_id, duration_ms, popularity, explicit, isrc
) = 1
UNION ALL BY NAME
SELECT 'artist' AS entity, artist_id AS id, artist AS name,
    count(*) OVER (PARTITION BY artist_id) AS entries
FROM tracks
WHERE artist_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY fetched_at DESC, artist) = 1
UNION ALL BY NAME
SELECT 'album' AS entity, album_id AS id, album AS name, release_date, artist_id,
    count(*) OVER (PARTITION BY album_id) AS entries
FROM tracks
WHERE album_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY album_id ORDER BY fetched_at DESC, album, release_date, artist_id
) = 1
