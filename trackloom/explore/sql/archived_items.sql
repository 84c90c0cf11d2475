-- The raw items, with null in place of malformed JSON.
SELECT id AS row_id, playlist_source, CASE WHEN json_valid(raw_json) THEN raw_json END AS item
FROM raw_playlist_items
