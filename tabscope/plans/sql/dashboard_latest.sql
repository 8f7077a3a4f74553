-- Per dashboard, the valid save (strict JSON object with a non-empty string name) with the largest save id.
WITH s AS (
  SELECT dash_id, save_id, doc,
         COALESCE(CASE WHEN json_valid(doc) THEN
           CASE WHEN json_type(doc) = 'OBJECT' THEN
             json_type(doc, '$.name') = 'VARCHAR' AND json_extract_string(doc, '$.name') <> '' END END, false) AS valid
  FROM dashboard_saves),
n AS (SELECT dash_id, COUNT(*) AS n_saves FROM s GROUP BY dash_id),
v AS (SELECT *, row_number() OVER (PARTITION BY dash_id ORDER BY save_id DESC) AS rn FROM s WHERE valid)
SELECT v.dash_id, v.save_id, json_extract_string(v.doc, '$.name') AS name,
       CAST(CASE WHEN json_type(v.doc, '$.widgets') = 'ARRAY' THEN json_array_length(v.doc, '$.widgets') ELSE 0 END AS INTEGER) AS widget_count,
       json_extract_string(v.doc, '$.created_at') AS created_at, json_extract_string(v.doc, '$.updated_at') AS updated_at,
       n.n_saves
FROM v JOIN n USING (dash_id) WHERE v.rn = 1
