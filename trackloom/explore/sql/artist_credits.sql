-- uses: archived_items
WITH lists AS (
    SELECT *, json_extract(item, '$.track.artists[*]') AS credits FROM archived_items
), credited AS (
    SELECT *, unnest(credits) AS credit, unnest(range(len(credits)))::INT AS credit_no FROM lists
)
SELECT row_id, credit_no, item ->> '$.track.id' AS track_id,
    credit ->> '$.id' AS artist_id, credit ->> '$.name' AS artist
FROM credited
