-- Every search: exact cosine ranking with a usable vector, else literal text matching, newest first.
WITH s AS (SELECT search_id, COALESCE(k, 10) AS k, query_text, query_vec,
                  query_vec IS NOT NULL AND list_sum(list_transform(query_vec, lambda x: x * x)) > 0 AS use_vec
           FROM search_log),
e AS (SELECT entry_id, CAST(embedding AS DOUBLE[]) AS v FROM catalog
      WHERE embedding IS NOT NULL AND list_sum(list_transform(embedding, lambda x: x * x)) > 0),
vs AS (SELECT s.search_id, s.k, e.entry_id, list_cosine_similarity(CAST(s.query_vec AS DOUBLE[]), e.v) AS sim
       FROM s, e WHERE s.use_vec),
vr AS (SELECT *, row_number() OVER (PARTITION BY search_id ORDER BY sim DESC, entry_id) AS rank FROM vs),
th AS (SELECT s.search_id, s.k, c.entry_id, c.created_at FROM s JOIN catalog c
         ON contains(lower(COALESCE(c.description, '')), lower(s.query_text)) OR contains(lower(c.filename), lower(s.query_text))
       WHERE NOT s.use_vec),
tr AS (SELECT *, row_number() OVER (PARTITION BY search_id ORDER BY created_at DESC, entry_id) AS rank FROM th)
SELECT search_id, CAST(rank AS INTEGER) AS rank, entry_id, 'vector' AS mode, round_even(sim, 3) AS similarity
FROM vr WHERE rank <= k
UNION ALL
SELECT search_id, CAST(rank AS INTEGER), entry_id, 'text', CAST(NULL AS DOUBLE) FROM tr WHERE rank <= k
