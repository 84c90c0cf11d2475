-- uses: isrc_variants
WITH listed AS (
    SELECT isrc, 'track_names' AS list, name AS value FROM tracks
    UNION
    SELECT isrc, 'albums', album FROM tracks
)
SELECT ordinal, isrc, id_count, list, value
FROM isrc_variants JOIN listed USING (isrc)
WHERE value IS NOT NULL
