WITH matches AS (
    SELECT DISTINCT name, artist, album, release_date[1:4] AS year,
        'https://music.example/track/' || id AS url
    FROM tracks
    WHERE contains(lower(name), 'velmo') OR contains(lower(artist), 'velmo')
)
SELECT (row_number() OVER (ORDER BY artist, name, album, year, url))::INT AS ordinal, *
FROM matches
QUALIFY ordinal <= 50
