-- uses: flat_items parsed_snapshots
SELECT * EXCLUDE (origin)
FROM flat_items
WHERE origin = 'snapshot' AND id <> ''
    AND playlist_source IN (SELECT playlist_id FROM parsed_snapshots WHERE state = 'complete')
