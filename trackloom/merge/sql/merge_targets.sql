-- uses: merge_parts
SELECT *, 'Merged playlist created on 2026-03-01' AS description, false AS is_public FROM merge_parts
