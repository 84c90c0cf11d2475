-- uses: flat_items archived_items
SELECT row_id,
    f.* EXCLUDE (position, origin)
        REPLACE (TRY_CAST(item ->> '$.track.explicit' AS BOOLEAN) AS explicit)
FROM flat_items f JOIN archived_items ON origin = 'archive' AND position = row_id
