-- The playlists that the manifest names.
WITH stripped AS (
    SELECT line_no,
        regexp_replace(line_text, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS playlist_id
    FROM manifest_lines
)
SELECT playlist_id, min(line_no) AS first_line, count(*) AS times_listed
FROM stripped
WHERE playlist_id <> '' AND NOT starts_with(playlist_id, '#')
GROUP BY playlist_id
