SELECT batch_id, fetched_at, http_status, len(ids)::INT AS requested,
    coalesce(len(audio_features), 0)::INT AS answered,
    CASE WHEN audio_features IS NULL THEN 'no_response' WHEN http_status >= 400 THEN 'error_status'
        WHEN answered < requested THEN 'short_response' END AS reason
FROM feature_batches
WHERE reason IS NOT NULL
