-- uses: flatten_items
WITH entries AS (
    SELECT id, name, artist, false AS is_new FROM tracks
    UNION ALL
    SELECT id, name, artist, true FROM flatten_items
), least AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS weight,
        count(*) FILTER (is_new) OVER (PARTITION BY id) AS appended
    FROM entries
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY is_new, name, artist) = 1
), numbered AS (
    SELECT *, row_number() OVER (ORDER BY is_new, name, artist, id) AS ordinal FROM least
)
SELECT *, (ordinal + 9999) // 10000 AS part_no, ((ordinal - 1) % 10000)::INT AS pos_in_part
FROM numbered
