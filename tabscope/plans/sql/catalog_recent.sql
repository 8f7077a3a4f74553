-- The twenty newest catalog entries (ties by entry id) with the creation minute.
SELECT CAST(row_number() OVER (ORDER BY created_at DESC, entry_id) AS INTEGER) AS rank, entry_id, filename, row_count,
       col_count, description, strftime(created_at, '%Y-%m-%d %H:%M') AS created
FROM catalog ORDER BY created_at DESC, entry_id LIMIT 20
