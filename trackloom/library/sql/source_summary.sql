WITH counts AS (
    SELECT coalesce(playlist_source, 'TOTAL') AS playlist_source,
        playlist_source IS NULL AS is_total,
        count(*) AS entries, count(DISTINCT id) AS unique_tracks,
        entries - unique_tracks AS duplicates
    FROM tracks
    GROUP BY ROLLUP (tracks.playlist_source)
)
SELECT *, coalesce((2000 * duplicates + entries) // nullif(2 * entries, 0) / 10, 0) AS dup_pct
FROM counts
