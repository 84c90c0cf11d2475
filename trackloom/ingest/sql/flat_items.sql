-- The items of current pages, of snapshots and of the raw archive, as columns.
-- uses: landed_items parsed_snapshots
WITH items AS (
    SELECT 'page' AS origin, playlist_id AS playlist_source, position, item
    FROM landed_items
    QUALIFY row_number() OVER (
        PARTITION BY playlist_id, position ORDER BY fetched_at DESC, page_id DESC
    ) = 1
    UNION ALL
    SELECT 'snapshot', playlist_id, unnest(range(len(items))), unnest(items) FROM parsed_snapshots
    UNION ALL
    SELECT 'archive', playlist_source, id, CASE WHEN json_valid(raw_json) THEN raw_json END
    FROM raw_playlist_items
)
SELECT playlist_source, position, origin,
    item ->> '$.track.id' AS id,
    item ->> '$.track.name' AS name,
    item ->> '$.track.artists[0].name' AS artist,
    item ->> '$.track.artists[0].id' AS artist_id,
    item ->> '$.track.album.name' AS album,
    item ->> '$.track.album.id' AS album_id,
    item ->> '$.track.album.release_date' AS release_date,
    TRY_CAST(item ->> '$.track.duration_ms' AS INT) AS duration_ms,
    TRY_CAST(item ->> '$.track.popularity' AS INT) AS popularity,
    CASE WHEN json_exists(item, '$.track.explicit')
        THEN TRY_CAST(item ->> '$.track.explicit' AS BOOLEAN) ELSE false END AS explicit,
    item ->> '$.track.external_ids.isrc' AS isrc,
    try_strptime(item ->> '$.added_at', '%Y-%m-%dT%H:%M:%SZ') AS added_at
FROM items
