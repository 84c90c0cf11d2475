-- uses: listed_playlists landed_playlists
SELECT playlist_id,
    CASE
        WHEN whole THEN 'whole'
        WHEN NOT whole THEN 'incomplete'
        WHEN playlist_id IN (SELECT playlist_id FROM playlist_pages) THEN 'unreadable'
        ELSE 'unfetched'
    END AS state,
    total, coalesce(next_offset, 0) AS next_offset
FROM listed_playlists LEFT JOIN landed_playlists USING (playlist_id)
