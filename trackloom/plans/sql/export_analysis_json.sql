SELECT 'weight_analysis_p1' AS export_name, count(DISTINCT (id, name, artist, album)) AS row_count,
    count(*) AS entries, count(DISTINCT id) AS unique_tracks
FROM tracks
WHERE playlist_source = 'playlist_1'
UNION ALL
SELECT 'deduplicated_tracks', count(DISTINCT (id, name)), count(*), count(DISTINCT id) FROM tracks
UNION ALL
SELECT 'playlist_comparison', count(DISTINCT playlist_source), count(*),
    count(DISTINCT (playlist_source, id))
FROM tracks
UNION ALL
SELECT 'summary', 1, count(*), count(DISTINCT id) FROM tracks
