-- uses: flat_items
SELECT * EXCLUDE (playlist_source, position, origin), playlist_source
FROM flat_items
WHERE origin = 'archive' AND id <> ''
