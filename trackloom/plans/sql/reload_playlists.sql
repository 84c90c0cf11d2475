-- uses: scan_pages landed_playlists
WITH stored AS (
    SELECT playlist_source, list(id) AS ids FROM tracks GROUP BY playlist_source
), fresh AS (
    SELECT playlist_id AS playlist_source, coalesce(list(id) FILTER (id IS NOT NULL), []) AS ids
    FROM landed_playlists LEFT JOIN scan_pages ON playlist_source = playlist_id
    WHERE whole
    GROUP BY playlist_id
), compared AS (
    SELECT playlist_source,
        CASE WHEN fresh.ids IS NULL THEN 'kept' WHEN stored.ids IS NULL THEN 'added'
            ELSE 'replaced' END AS outcome,
        coalesce(stored.ids, []) AS earlier, coalesce(fresh.ids, stored.ids) AS later
    FROM stored FULL JOIN fresh USING (playlist_source)
)
SELECT playlist_source, outcome, len(earlier) AS entries_before, len(later) AS entries,
    len(list_distinct(earlier || later)) - len(list_distinct(earlier)) AS ids_added,
    len(list_distinct(earlier || later)) - len(list_distinct(later)) AS ids_removed
FROM compared
