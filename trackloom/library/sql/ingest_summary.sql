SELECT count(DISTINCT playlist_source) AS playlists, count(*) AS total_entries,
    count(DISTINCT (playlist_source, id)) AS total_unique
FROM tracks
