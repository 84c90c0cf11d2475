-- The pages whose body is a JSON object with an items array.
WITH parsed AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM playlist_pages)
SELECT page_id, playlist_id, page_offset, fetched_at,
    TRY_CAST(doc ->> '$.total' AS BIGINT) AS total,
    json_extract(doc, '$.items[*]') AS items
FROM parsed
WHERE json_type(doc, '$.items') = 'ARRAY'
