-- uses: readable_pages landed_items
SELECT page_id, item_index::INT AS item_index, playlist_id, position,
    if((item ->> '$.track') IS NULL, 'no_track', 'no_id') AS reason
FROM landed_items
WHERE coalesce(item ->> '$.track.id', '') = ''
UNION ALL
SELECT page_id, -1, playlist_id, NULL, 'unreadable_page'
FROM playlist_pages ANTI JOIN readable_pages USING (page_id)
