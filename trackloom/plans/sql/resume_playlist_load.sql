-- uses: listed_playlists flat_items parsed_snapshots landed_playlists
WITH sources AS (
    SELECT playlist_id, state IS NOT DISTINCT FROM 'complete' AS is_final,
        coalesce(resume_offset, 0) AS resume_offset
    FROM listed_playlists LEFT JOIN parsed_snapshots USING (playlist_id)
), supplied AS (
    SELECT i.*, is_final
    FROM flat_items i JOIN sources ON playlist_id = playlist_source
    WHERE origin = if(is_final OR position < resume_offset, 'snapshot', 'page')
), finished AS (
    SELECT playlist_id
    FROM landed_playlists
    WHERE coalesce(total, 0) <= (
        SELECT count(*) FROM supplied WHERE playlist_source = playlist_id AND position < total
    )
)
SELECT * EXCLUDE (is_final)
FROM supplied
WHERE id <> '' AND (is_final OR playlist_source IN (FROM finished))
