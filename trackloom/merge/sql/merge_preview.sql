-- uses: merged_tracks
WITH sections AS (
    SELECT 'top_weighted' AS section,
        (row_number() OVER (ORDER BY count(*) DESC, t.name, id, t.artist, album))::INT AS ordinal,
        id, if(length(t.name) > 40, t.name[1:40] || '...', t.name) AS name,
        if(length(t.artist) > 25, t.artist[1:25] || '...', t.artist) AS artist, count(*) AS weight
    FROM tracks t
    WHERE playlist_source = 'playlist_1'
    GROUP BY id, t.name, t.artist, album
    QUALIFY ordinal <= 10
    UNION ALL
    SELECT 'merged', ordinal::INT, id, name, artist, weight FROM merged_tracks WHERE ordinal <= 20
)
SELECT *,
    (SELECT (2000 * (count(*) - count(DISTINCT id)) + count(*)) // nullif(2 * count(*), 0) / 10
    FROM tracks) AS reduction_pct
FROM sections
