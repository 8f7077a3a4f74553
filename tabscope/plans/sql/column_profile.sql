-- Type, distinct count, percent null and first three non-null values per column.
WITH long AS (
  SELECT 'emp_code' AS "column", 1 AS position, row_no, CAST(emp_code AS VARCHAR) AS v FROM roster
  UNION ALL SELECT 'full_name' AS "column", 2 AS position, row_no, CAST(full_name AS VARCHAR) AS v FROM roster
  UNION ALL SELECT 'email' AS "column", 3 AS position, row_no, CAST(email AS VARCHAR) AS v FROM roster
  UNION ALL SELECT 'phone' AS "column", 4 AS position, row_no, CAST(phone AS VARCHAR) AS v FROM roster
  UNION ALL SELECT 'dept' AS "column", 5 AS position, row_no, CAST(dept AS VARCHAR) AS v FROM roster
  UNION ALL SELECT 'age' AS "column", 6 AS position, row_no, CAST(age AS VARCHAR) AS v FROM roster
  UNION ALL SELECT 'salary' AS "column", 7 AS position, row_no, CASE WHEN isnan(salary) THEN NULL ELSE CAST(salary AS VARCHAR) END AS v FROM roster
  UNION ALL SELECT 'tax_paid' AS "column", 8 AS position, row_no, CASE WHEN isnan(tax_paid) THEN NULL ELSE CAST(tax_paid AS VARCHAR) END AS v FROM roster
  UNION ALL SELECT 'bonus' AS "column", 9 AS position, row_no, CASE WHEN isnan(bonus) THEN NULL ELSE CAST(bonus AS VARCHAR) END AS v FROM roster
  UNION ALL SELECT 'rating' AS "column", 10 AS position, row_no, CASE WHEN isnan(rating) THEN NULL ELSE CAST(rating AS VARCHAR) END AS v FROM roster
  UNION ALL SELECT 'hours_week' AS "column", 11 AS position, row_no, CASE WHEN isnan(hours_week) THEN NULL ELSE CAST(hours_week AS VARCHAR) END AS v FROM roster
  UNION ALL SELECT 'remote' AS "column", 12 AS position, row_no, CASE WHEN remote THEN 'true' WHEN NOT remote THEN 'false' END AS v FROM roster
  UNION ALL SELECT 'hired' AS "column", 13 AS position, row_no, CAST(hired AS VARCHAR) AS v FROM roster
  UNION ALL SELECT 'currency' AS "column", 14 AS position, row_no, CAST(currency AS VARCHAR) AS v FROM roster
  UNION ALL SELECT 'city' AS "column", 15 AS position, row_no, CAST(city AS VARCHAR) AS v FROM roster
  UNION ALL SELECT 'score_raw' AS "column", 16 AS position, row_no, CAST(score_raw AS VARCHAR) AS v FROM roster
  UNION ALL SELECT 'notes' AS "column", 17 AS position, row_no, CAST(notes AS VARCHAR) AS v FROM roster
  UNION ALL SELECT 'updated_at' AS "column", 18 AS position, row_no, regexp_replace(regexp_replace(CAST(updated_at AS VARCHAR), '(\.[0-9]*?)0+$', '\1'), '\.$', '') AS v FROM roster
),
stats AS (
  SELECT "column", position, COUNT(*) AS n_rows, COUNT(*) - COUNT(v) AS n_null, COUNT(DISTINCT v) AS distinct_count
  FROM long GROUP BY "column", position
),
types AS (SELECT * FROM (VALUES ('emp_code', 'string'), ('full_name', 'string'), ('email', 'string'), ('phone', 'string'), ('dept', 'string'), ('age', 'bigint'), ('salary', 'double'), ('tax_paid', 'double'), ('bonus', 'double'), ('rating', 'double'), ('hours_week', 'double'), ('remote', 'boolean'), ('hired', 'string'), ('currency', 'string'), ('city', 'string'), ('score_raw', 'string'), ('notes', 'string'), ('updated_at', 'timestamp_ntz')) AS t("column", dtype)),
samples AS (SELECT "column", list(v ORDER BY row_no)[1:3] AS sample FROM long WHERE v IS NOT NULL GROUP BY "column")
SELECT s."column", CAST(s.position AS INTEGER) AS position, t.dtype, s.distinct_count,
       CASE WHEN s.n_rows = 0 THEN 0.0 ELSE round_even(100.0 * s.n_null / s.n_rows, 1) END AS null_pct,
       COALESCE(p.sample, []) AS sample
FROM stats s JOIN types t USING ("column") LEFT JOIN samples p USING ("column")
