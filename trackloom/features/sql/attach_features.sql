WITH asked AS (
    SELECT *, unnest(ids) AS track_id, unnest(range(len(ids)))::INT AS answer_no
    FROM feature_batches
), answered AS (
    SELECT *, audio_features[answer_no + 1] AS answer FROM asked
)
SELECT track_id, answer.* EXCLUDE (id), fetched_at, batch_id, answer_no
FROM answered
WHERE track_id IS NOT NULL AND answer IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY track_id ORDER BY fetched_at DESC, batch_id DESC, answer_no DESC
) = 1
