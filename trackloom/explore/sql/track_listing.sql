-- uses: dedup_tracks
SELECT id, name, artist, album,
    if(s >= 3600, printf('%d:%02d:%02d', s // 3600, s // 60 % 60, s % 60),
        printf('%d:%02d', s // 60, s % 60)) AS length,
    'https://music.example/track/' || id AS track_url,
    'https://music.example/artist/' || artist_id AS artist_url,
    if(starts_with(id, 'music:'), id, 'music:track:' || id) AS uri
FROM (SELECT *, duration_ms // 1000 AS s FROM dedup_tracks)
