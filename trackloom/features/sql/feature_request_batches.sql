-- uses: missing_features
SELECT id, (row_number() OVER (ORDER BY id) - 1) // 100 AS batch_no,
    ((row_number() OVER (ORDER BY id) - 1) % 100)::INT AS pos_in_batch
FROM missing_features
