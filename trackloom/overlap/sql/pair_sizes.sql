SELECT count(DISTINCT id) FILTER (playlist_source = 'playlist_1') AS p1_unique,
    count(DISTINCT id) FILTER (playlist_source = 'playlist_2') AS p2_unique,
    p1_unique + p2_unique - count(DISTINCT id) AS in_both,
    p1_unique - in_both AS only_p1, p2_unique - in_both AS only_p2
FROM tracks
WHERE playlist_source IN ('playlist_1', 'playlist_2')
