-- uses: pair_sizes
WITH weights AS (
    SELECT count(*) AS weight
    FROM tracks
    WHERE playlist_source = 'playlist_1'
    GROUP BY id, name, artist, album
), counts AS (
    SELECT count(*) FILTER (playlist_source = 'playlist_1') AS playlist_1_entries,
        count(*) FILTER (playlist_source = 'playlist_2') AS playlist_2_entries,
        count(*) AS total_entries, count(DISTINCT id) AS unique_tracks,
        total_entries - unique_tracks AS duplicates_removed,
        coalesce((2000 * duplicates_removed + count(*)) // nullif(2 * count(*), 0) / 10, 0)
            AS reduction_pct
    FROM tracks
    WHERE playlist_source IN ('playlist_1', 'playlist_2')
), repeats AS (
    SELECT coalesce(max(weight), 0) AS highest_weight_p1,
        coalesce((200 * sum(weight) + count(*)) // (2 * count(*)) / 100, 0) AS avg_weight_p1,
        count(*) FILTER (weight > 1) AS tracks_with_duplicates_p1
    FROM weights
)
SELECT counts.*, only_p1, only_p2, in_both, repeats.*
FROM counts POSITIONAL JOIN pair_sizes POSITIONAL JOIN repeats
