-- Every item of every readable page, with its position.
-- uses: readable_pages
SELECT *, page_offset + item_index AS position
FROM (
    SELECT * EXCLUDE (items), unnest(items) AS item, unnest(range(len(items))) AS item_index
    FROM readable_pages
)
