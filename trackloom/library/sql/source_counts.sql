SELECT playlist_source, count(*) AS entries, count(DISTINCT id) AS unique_tracks
FROM tracks
GROUP BY playlist_source
