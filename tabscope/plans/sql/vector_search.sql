-- Exact cosine top-k catalog entries for each search with a usable vector.
WITH q AS (SELECT search_id, COALESCE(k, 10) AS k, CAST(query_vec AS DOUBLE[]) AS v FROM search_log
           WHERE query_vec IS NOT NULL AND list_sum(list_transform(query_vec, lambda x: x * x)) > 0),
e AS (SELECT entry_id, CAST(embedding AS DOUBLE[]) AS v FROM catalog
      WHERE embedding IS NOT NULL AND list_sum(list_transform(embedding, lambda x: x * x)) > 0),
s AS (SELECT q.search_id, q.k, e.entry_id, list_cosine_similarity(q.v, e.v) AS sim FROM q, e),
r AS (SELECT *, row_number() OVER (PARTITION BY search_id ORDER BY sim DESC, entry_id) AS rank FROM s)
SELECT search_id, CAST(rank AS INTEGER) AS rank, entry_id, round_even(sim, 3) AS similarity FROM r WHERE rank <= k
