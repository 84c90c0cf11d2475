-- uses: monthly_duplication
WITH latest AS (
    SELECT playlist_source, max(month) FILTER (entries > unique_tracks) AS last_repeat_month
    FROM monthly_duplication
    GROUP BY playlist_source
)
SELECT *,
    (SELECT min(month) FROM monthly_duplication m
    WHERE m.playlist_source = l.playlist_source AND m.month > l.last_repeat_month) AS cutoff_month
FROM latest l
