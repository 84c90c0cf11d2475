-- uses: flatten_features
SELECT *, if(track_id IN (SELECT track_id FROM audio_features), 'replaced', 'inserted') AS outcome
FROM flatten_features
UNION ALL
SELECT *, 'kept' FROM audio_features ANTI JOIN flatten_features USING (track_id)
