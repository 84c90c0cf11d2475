SELECT id, name, artist, album, count(*) AS playlist1_weight,
    if(id IN (SELECT id FROM tracks WHERE playlist_source = 'playlist_2'), 'Yes', 'No')
        AS in_playlist2
FROM tracks
WHERE playlist_source = 'playlist_1'
GROUP BY id, name, artist, album
