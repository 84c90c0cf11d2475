SELECT id,
    count(DISTINCT (name, artist, artist_id, album, album_id, release_date, duration_ms, popularity,
        explicit, isrc)) AS variants,
    count(*) AS entries,
    concat_ws(',',
        if(count(DISTINCT [name]) > 1, 'name', NULL),
        if(count(DISTINCT [artist]) > 1, 'artist', NULL),
        if(count(DISTINCT [artist_id]) > 1, 'artist_id', NULL),
        if(count(DISTINCT [album]) > 1, 'album', NULL),
        if(count(DISTINCT [album_id]) > 1, 'album_id', NULL),
        if(count(DISTINCT [release_date]) > 1, 'release_date', NULL),
        if(count(DISTINCT [duration_ms]) > 1, 'duration_ms', NULL),
        if(count(DISTINCT [popularity]) > 1, 'popularity', NULL),
        if(count(DISTINCT [explicit]) > 1, 'explicit', NULL),
        if(count(DISTINCT [isrc]) > 1, 'isrc', NULL)
    ) AS drifted_columns
FROM tracks
GROUP BY id
HAVING variants > 1
