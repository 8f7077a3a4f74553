-- Literal case-insensitive search of descriptions and filenames, newest first, k per search.
WITH hits AS (
  SELECT s.search_id, COALESCE(s.k, 10) AS k, c.entry_id, c.created_at
  FROM search_log s JOIN catalog c
    ON contains(lower(COALESCE(c.description, '')), lower(s.query_text)) OR contains(lower(c.filename), lower(s.query_text))
),
r AS (SELECT *, row_number() OVER (PARTITION BY search_id ORDER BY created_at DESC, entry_id) AS rank FROM hits)
SELECT search_id, CAST(rank AS INTEGER) AS rank, entry_id, strftime(created_at, '%Y-%m-%d %H:%M') AS created
FROM r WHERE rank <= k
