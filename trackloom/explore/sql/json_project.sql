-- uses: archived_items
SELECT row_id, item ->> '$.track.name' AS name, item ->> '$.track.preview_url' AS preview_url,
    item ->> '$.added_by.id' AS added_by, item ->> '$.track.linked_from.id' AS linked_from,
    item ->> '$.track.artists[1].name' AS second_artist,
    item ->> '$.track.album.images[0].url' AS cover_url,
    json_normalize(item ->> '$.track.album.images')::VARCHAR AS album_images
FROM archived_items
