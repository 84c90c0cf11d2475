-- uses: attach_features
SELECT * EXCLUDE (batch_id, answer_no) FROM attach_features
UNION ALL
SELECT * FROM audio_features ANTI JOIN attach_features USING (track_id)
