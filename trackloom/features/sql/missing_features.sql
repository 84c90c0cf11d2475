SELECT id FROM tracks EXCEPT SELECT track_id FROM audio_features
