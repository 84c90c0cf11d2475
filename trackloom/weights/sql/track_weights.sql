SELECT id, name, artist, album, count(*) AS weight,
    min(added_at) AS first_added, max(added_at) AS last_added
FROM tracks
GROUP BY ALL
