-- uses: scan_pages playlist_fetch_states
SELECT *
FROM scan_pages
WHERE playlist_source IN (SELECT playlist_id FROM playlist_fetch_states WHERE state = 'whole')
