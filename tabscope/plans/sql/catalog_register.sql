-- Entries stored from 2026 on whose fingerprint is new to the earlier store and first in the batch.
WITH store AS (SELECT * FROM catalog WHERE created_at < TIMESTAMP '2026-01-01 00:00:00'),
batch AS (SELECT *, row_number() OVER (PARTITION BY file_hash ORDER BY created_at, entry_id) AS rn
          FROM catalog WHERE created_at >= TIMESTAMP '2026-01-01 00:00:00')
SELECT entry_id, file_hash, substr(filename, 1, 500) AS filename, substr(description, 1, 4000) AS description, created_at
FROM batch WHERE rn = 1 AND file_hash NOT IN (SELECT file_hash FROM store)
