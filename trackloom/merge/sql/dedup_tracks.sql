SELECT * EXCLUDE (playlist_source, fetched_at)
FROM tracks
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY name, artist, added_at DESC NULLS LAST, artist_id, album, album_id, release_date,
        duration_ms, popularity, explicit, isrc
) = 1
