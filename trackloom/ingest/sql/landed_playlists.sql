-- Each playlist with a readable page: its stated length and the first position without an item.
-- uses: readable_pages landed_items
WITH totals AS (
    SELECT playlist_id, max(total) AS total FROM readable_pages GROUP BY playlist_id
), open_positions AS (
    (SELECT playlist_id, 0 AS position FROM totals
    UNION SELECT playlist_id, position + 1 FROM landed_items)
    EXCEPT SELECT playlist_id, position FROM landed_items
)
SELECT playlist_id, total, min(position) AS next_offset,
    min(position) >= coalesce(total, 0) AS whole
FROM totals JOIN open_positions USING (playlist_id)
GROUP BY playlist_id, total
