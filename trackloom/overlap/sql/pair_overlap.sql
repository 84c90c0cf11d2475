WITH a AS (
    SELECT DISTINCT id FROM tracks WHERE playlist_source = 'playlist_1'
), sizes AS (
    SELECT playlist_source, (SELECT count(*) FROM a) AS p1_unique, count(DISTINCT id) AS p2_unique,
        count(DISTINCT id) FILTER (id IN (FROM a)) AS in_both
    FROM tracks
    WHERE playlist_source <> 'playlist_1'
    GROUP BY playlist_source
)
SELECT *, p1_unique - in_both AS only_p1, p2_unique - in_both AS only_p2,
    100 * in_both / nullif(p1_unique, 0) AS p1_shared_pct
FROM sizes
