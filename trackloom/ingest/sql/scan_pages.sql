-- uses: flat_items
SELECT * EXCLUDE (origin) FROM flat_items WHERE origin = 'page' AND id <> ''
