-- uses: attach_features
WITH updates AS (
    SELECT * EXCLUDE (batch_id, answer_no)
    FROM attach_features
    WHERE track_id IN (SELECT id FROM tracks)
)
SELECT *, if(track_id IN (SELECT track_id FROM audio_features), 'replaced', 'inserted') AS outcome
FROM updates
UNION ALL
SELECT *, 'kept' FROM audio_features ANTI JOIN updates USING (track_id)
