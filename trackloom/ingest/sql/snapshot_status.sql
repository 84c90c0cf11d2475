-- uses: parsed_snapshots
SELECT file_name, playlist_id, state, len(items) AS item_count,
    len(list_filter(items, lambda item: (item ->> '$.track.id') <> '')) AS valid_items,
    resume_offset, error
FROM parsed_snapshots
