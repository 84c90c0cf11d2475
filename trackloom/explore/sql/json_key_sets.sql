-- uses: archived_items
WITH found AS (
    SELECT path, json_extract(item, path) AS value
    FROM (
        SELECT item, unnest(['$', '$.track', '$.track.album', '$.track.external_ids']) AS path
        FROM archived_items
    )
)
SELECT path,
    coalesce(array_to_string(list_sort(list_distinct(json_keys(value))), ','), '') AS key_set,
    count(*) AS item_count
FROM found
WHERE json_type(value) = 'OBJECT'
GROUP BY ALL
