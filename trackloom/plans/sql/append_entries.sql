-- uses: flatten_items
SELECT playlist_source, count(*) FILTER (stored) AS entries_before,
    count(*) FILTER (NOT stored) AS appended, count(*) AS entries,
    count(DISTINCT id) AS unique_tracks
FROM (
    SELECT playlist_source, id, true AS stored FROM tracks
    UNION ALL SELECT playlist_source, id, false FROM flatten_items
)
GROUP BY playlist_source
