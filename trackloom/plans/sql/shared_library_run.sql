-- uses: scan_pages flatten_items stream_feature_upsert
WITH entries AS (
    SELECT playlist_source, id FROM scan_pages
    UNION ALL
    SELECT playlist_source, id FROM flatten_items
)
SELECT playlist_source, id, count(*) AS weight, track_id IS NOT NULL AS has_features,
    tempo, energy, valence
FROM entries LEFT JOIN stream_feature_upsert ON track_id = id
GROUP BY ALL
