-- uses: entry_genres
SELECT genre, count(*) AS entries, count(DISTINCT id) AS unique_tracks,
    count(DISTINCT artist_id) AS artists
FROM entry_genres
GROUP BY genre
