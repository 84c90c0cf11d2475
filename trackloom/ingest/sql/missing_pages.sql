-- uses: listed_playlists readable_pages
WITH needed AS (
    SELECT playlist_id, unnest(range(0, greatest(max(total), 1), 100)) AS page_offset,
        max(total) AS total
    FROM listed_playlists LEFT JOIN readable_pages USING (playlist_id)
    GROUP BY playlist_id
)
SELECT n.*,
    CASE WHEN EXISTS (
        FROM playlist_pages p WHERE p.playlist_id = n.playlist_id AND p.page_offset = n.page_offset
    ) THEN 'unreadable' ELSE 'absent' END AS reason
FROM needed n ANTI JOIN readable_pages USING (playlist_id, page_offset)
