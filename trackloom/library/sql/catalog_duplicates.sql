-- uses: normalize_catalog
SELECT t.id, t.name, a.name AS artist, t.entries AS duplicate_count
FROM normalize_catalog t JOIN normalize_catalog a ON a.id = t.artist_id
WHERE t.entity = 'track' AND a.entity = 'artist' AND t.entries > 1
