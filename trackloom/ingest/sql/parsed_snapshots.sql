-- Every checkpoint file with its state and its items.
WITH parsed AS (
    SELECT file_name, CASE WHEN json_valid(body) THEN body END AS doc FROM playlist_snapshots
), classified AS (
    SELECT *,
        CASE
            WHEN json_type(doc) = 'ARRAY' THEN 'complete'
            WHEN json_type(doc, '$.tracks') IS DISTINCT FROM 'ARRAY' THEN 'unreadable'
            WHEN (doc ->> '$.complete') = 'true' THEN 'complete'
            ELSE 'partial'
        END AS state
    FROM parsed
)
SELECT file_name, state,
    CASE WHEN starts_with(file_name, 'playlist_') AND ends_with(file_name, '.json')
        THEN file_name[10:-6] END AS playlist_id,
    CASE WHEN json_type(doc) = 'ARRAY' THEN json_extract(doc, '$[*]')
        WHEN state <> 'unreadable' THEN json_extract(doc, '$.tracks[*]') ELSE [] END AS items,
    CASE state WHEN 'partial' THEN coalesce(TRY_CAST(doc ->> '$.next_offset' AS BIGINT), 0)
        WHEN 'unreadable' THEN 0 END AS resume_offset,
    CASE WHEN state <> 'unreadable' THEN doc ->> '$.error' END AS error
FROM classified
