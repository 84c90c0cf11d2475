SELECT count(*) AS original_entries, count(DISTINCT (id, name)) AS unique_tracks,
    count(*) FILTER (playlist_source = 'playlist_1') AS p1_entries,
    count(*) FILTER (playlist_source = 'playlist_2') AS p2_entries,
    count(*) FILTER (playlist_source = 'playlist_1' AND in_second) AS cross_playlist_overlap,
    original_entries - unique_tracks AS duplicates_removed
FROM (
    SELECT *, bool_or(playlist_source = 'playlist_2') OVER (PARTITION BY id, name) AS in_second
    FROM tracks
)
