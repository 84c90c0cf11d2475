WITH filled AS (
    SELECT 'tracks' AS table_name, *, (SELECT count(*) FROM tracks) AS row_count
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM tracks) ON COLUMNS(*) INTO NAME column_name VALUE n)
    UNION ALL
    SELECT 'audio_features', *, (SELECT count(*) FROM audio_features)
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM audio_features) ON COLUMNS(*))
)
SELECT table_name, column_name, ordinal_position::INT AS ordinal,
    CASE data_type
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'INTEGER' THEN 'int'
        WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
        ELSE lower(data_type)
    END AS column_type,
    row_count, row_count - n AS null_count
FROM filled JOIN information_schema.columns USING (table_name, column_name)
