SELECT id, name, artist, count(*) AS duplicate_count,
    count(*) FILTER (playlist_source = 'playlist_1') AS in_p1,
    count(*) FILTER (playlist_source = 'playlist_2') AS in_p2,
    string_agg(coalesce(strftime(added_at, '%Y-%m-%d %H:%M:%S'), 'null'), ',' ORDER BY added_at)
        AS addition_dates,
    string_agg(DISTINCT playlist_source, ',' ORDER BY playlist_source) AS source_playlists
FROM tracks
GROUP BY ALL
HAVING count(*) > 1
