WITH least AS (
    SELECT owner_id, id, t.name, artist, count(*) OVER (PARTITION BY owner_id, id) AS weight
    FROM tracks t JOIN playlists ON playlist_id = playlist_source
    WHERE owner_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY owner_id, id ORDER BY t.name, artist) = 1
)
SELECT *, row_number() OVER (PARTITION BY owner_id ORDER BY name, artist, id) AS ordinal,
    (ordinal + 9999) // 10000 AS part_no
FROM least
