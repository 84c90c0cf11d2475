SELECT id, first(name ORDER BY name, artist) AS name, first(artist ORDER BY name, artist) AS artist,
    count(*) FILTER (playlist_source = 'playlist_1') AS playlist1_weight,
    count(*) FILTER (playlist_source = 'playlist_2') AS playlist2_weight
FROM tracks
WHERE playlist_source IN ('playlist_1', 'playlist_2')
GROUP BY id
HAVING least(playlist1_weight, playlist2_weight) >= 2
