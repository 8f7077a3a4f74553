-- One entry per fingerprint: the earliest stored (ties by entry id), with the number of copies.
SELECT * EXCLUDE (rn) FROM (
  SELECT c.*, COUNT(*) OVER (PARTITION BY file_hash) AS n_copies,
         row_number() OVER (PARTITION BY file_hash ORDER BY created_at, entry_id) AS rn
  FROM catalog c) WHERE rn = 1
