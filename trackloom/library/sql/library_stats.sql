WITH stats AS (
    SELECT count(DISTINCT id) AS unique_tracks, count(DISTINCT artist_id) AS unique_artists,
        count(DISTINCT album_id) AS unique_albums,
        sum(duration_ms)::BIGINT AS total_duration_ms, avg(duration_ms) AS avg_duration_ms,
        min(duration_ms) AS min_duration_ms, max(duration_ms) AS max_duration_ms,
        (20 * sum(popularity) + count(popularity)) // (2 * count(popularity)) / 10
            AS avg_popularity,
        count(*) FILTER (explicit) AS explicit_count
    FROM (SELECT DISTINCT id, artist_id, album_id, duration_ms, popularity, explicit FROM tracks)
), labelled AS (
    SELECT *, list_transform(
        [floor(avg_duration_ms / 1000)::BIGINT, min_duration_ms // 1000, max_duration_ms // 1000],
        lambda s: CASE WHEN s >= 3600 THEN printf('%d:%02d:%02d', s // 3600, s // 60 % 60, s % 60)
            ELSE printf('%d:%02d', s // 60, s % 60) END
    ) AS labels
    FROM stats
)
SELECT * EXCLUDE (labels),
    (2000 * explicit_count + unique_tracks) // nullif(2 * unique_tracks, 0) / 10 AS explicit_pct,
    printf('%dh %dm', total_duration_ms // 3600000, total_duration_ms // 60000 % 60) AS total_label,
    labels[1] AS avg_label, labels[2] AS min_label, labels[3] AS max_label
FROM labelled
