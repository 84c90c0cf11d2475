SELECT id, name, min(COLUMNS('^(artist|album|release_date|duration_ms|popularity|isrc)$')),
    min(added_at) AS first_added, max(added_at) AS last_added,
    count(*) FILTER (playlist_source = 'playlist_1') AS playlist1_count,
    count(*) FILTER (playlist_source = 'playlist_2') AS playlist2_count,
    count(*) AS total_weight
FROM tracks
GROUP BY id, name
