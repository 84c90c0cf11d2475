WITH maps AS (
    SELECT *, CASE WHEN json_valid(body) THEN body END -> '$.features' AS features
    FROM feature_checkpoints
), members AS (
    SELECT checkpoint_id, saved_at, unnest(json_keys(features)) AS track_id,
        unnest(json_extract(features, '$.*')) AS feature
    FROM maps
    WHERE json_type(features) = 'OBJECT'
)
SELECT track_id,
    unnest(json_transform(feature, '{
        "danceability": "DOUBLE", "energy": "DOUBLE", "key": "INT", "loudness": "DOUBLE",
        "mode": "INT", "speechiness": "DOUBLE", "acousticness": "DOUBLE",
        "instrumentalness": "DOUBLE", "liveness": "DOUBLE", "valence": "DOUBLE", "tempo": "DOUBLE",
        "duration_ms": "INT", "time_signature": "INT"
    }')),
    saved_at AS fetched_at
FROM members
WHERE len(json_keys(feature)) > 0
QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY saved_at DESC, checkpoint_id DESC) = 1
