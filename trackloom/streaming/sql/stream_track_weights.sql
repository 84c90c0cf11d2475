SELECT id, first(name ORDER BY name, artist) AS name, first(artist ORDER BY name, artist) AS artist,
    count(*) AS weight, min(added_at) AS first_added, max(added_at) AS last_added
FROM tracks
GROUP BY id
