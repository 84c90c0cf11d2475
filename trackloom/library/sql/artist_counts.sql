SELECT row_number() OVER (ORDER BY count(DISTINCT id) DESC, artist, artist_id) AS ordinal,
    artist, artist_id, count(DISTINCT id) AS unique_tracks, count(*) AS total_entries,
    'https://music.example/artist/' || artist_id AS url
FROM tracks
GROUP BY artist, artist_id
HAVING count(DISTINCT id) >= 2
