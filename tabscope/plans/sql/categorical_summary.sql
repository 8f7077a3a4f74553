-- Non-null count, distinct count, most frequent value (ties to the smallest) and its count
-- for each text or timestamp roster column.
WITH long AS (
  SELECT 'emp_code' AS c, emp_code AS v FROM roster
  UNION ALL SELECT 'full_name', full_name FROM roster
  UNION ALL SELECT 'email', email FROM roster
  UNION ALL SELECT 'phone', phone FROM roster
  UNION ALL SELECT 'dept', dept FROM roster
  UNION ALL SELECT 'hired', hired FROM roster
  UNION ALL SELECT 'currency', currency FROM roster
  UNION ALL SELECT 'city', city FROM roster
  UNION ALL SELECT 'score_raw', score_raw FROM roster
  UNION ALL SELECT 'notes', notes FROM roster
  UNION ALL SELECT 'updated_at', regexp_replace(regexp_replace(CAST(updated_at AS VARCHAR), '(\.[0-9]*?)0+$', '\1'), '\.$', '') FROM roster
),
counts AS (SELECT c, v, COUNT(*) AS n FROM long WHERE v IS NOT NULL GROUP BY c, v),
ranked AS (SELECT c, v, n, row_number() OVER (PARTITION BY c ORDER BY n DESC, v ASC) AS rn FROM counts),
cols AS (SELECT DISTINCT c FROM long)
SELECT cols.c AS "column",
       (SELECT COUNT(v) FROM long l WHERE l.c = cols.c) AS count,
       (SELECT COUNT(*) FROM counts k WHERE k.c = cols.c) AS "unique",
       r.v AS top, r.n AS freq
FROM cols LEFT JOIN ranked r ON r.c = cols.c AND r.rn = 1
