-- Each entry once for every genre of its artist.
SELECT playlist_source, id, artist_id, genre
FROM tracks
JOIN (SELECT DISTINCT artist_id, unnest(genres) AS genre FROM artist_genres) USING (artist_id)
WHERE genre IS NOT NULL
