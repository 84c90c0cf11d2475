-- uses: load_playlists attach_features
WITH least AS (
    SELECT id, name, artist, count(*) OVER (PARTITION BY id) AS weight
    FROM load_playlists
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY name, artist) = 1
)
SELECT *, id IN (SELECT track_id FROM attach_features) AS has_features,
    row_number() OVER (ORDER BY name, artist, id) AS ordinal, (ordinal + 9999) // 10000 AS part_no
FROM least
