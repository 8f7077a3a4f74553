-- One descriptive row per column: counts and top value, or moments and five-number summary.
WITH nl AS (
  SELECT 'age' AS "column", CAST(age AS DOUBLE) AS v FROM roster
  UNION ALL SELECT 'salary' AS "column", CASE WHEN isnan(salary) THEN NULL ELSE salary END AS v FROM roster
  UNION ALL SELECT 'tax_paid' AS "column", CASE WHEN isnan(tax_paid) THEN NULL ELSE tax_paid END AS v FROM roster
  UNION ALL SELECT 'bonus' AS "column", CASE WHEN isnan(bonus) THEN NULL ELSE bonus END AS v FROM roster
  UNION ALL SELECT 'rating' AS "column", CASE WHEN isnan(rating) THEN NULL ELSE rating END AS v FROM roster
  UNION ALL SELECT 'hours_week' AS "column", CASE WHEN isnan(hours_week) THEN NULL ELSE hours_week END AS v FROM roster
  UNION ALL SELECT 'remote' AS "column", CAST(CAST(remote AS INTEGER) AS DOUBLE) AS v FROM roster
),
n AS (SELECT "column", COUNT(v) AS count, CAST(NULL AS BIGINT) AS "unique", CAST(NULL AS VARCHAR) AS top,
             CAST(NULL AS BIGINT) AS freq, round_even(AVG(v), 4) AS mean, round_even(STDDEV_SAMP(v), 4) AS std,
             MIN(v) AS min, round_even(quantile_cont(v, 0.25), 4) AS q25, round_even(quantile_cont(v, 0.5), 4) AS q50,
             round_even(quantile_cont(v, 0.75), 4) AS q75, MAX(v) AS max
      FROM nl GROUP BY "column"),
cl AS (
  SELECT 'emp_code' AS c, emp_code AS v FROM roster
  UNION ALL SELECT 'full_name' AS c, full_name AS v FROM roster
  UNION ALL SELECT 'email' AS c, email AS v FROM roster
  UNION ALL SELECT 'phone' AS c, phone AS v FROM roster
  UNION ALL SELECT 'dept' AS c, dept AS v FROM roster
  UNION ALL SELECT 'hired' AS c, hired AS v FROM roster
  UNION ALL SELECT 'currency' AS c, currency AS v FROM roster
  UNION ALL SELECT 'city' AS c, city AS v FROM roster
  UNION ALL SELECT 'score_raw' AS c, score_raw AS v FROM roster
  UNION ALL SELECT 'notes' AS c, notes AS v FROM roster
  UNION ALL SELECT 'updated_at' AS c, regexp_replace(regexp_replace(CAST(updated_at AS VARCHAR), '(\.[0-9]*?)0+$', '\1'), '\.$', '') AS v FROM roster
),
counts AS (SELECT c, v, COUNT(*) AS k FROM cl WHERE v IS NOT NULL GROUP BY c, v),
ranked AS (SELECT c, v, k, row_number() OVER (PARTITION BY c ORDER BY k DESC, v ASC) AS rn FROM counts),
t AS (SELECT cols.c AS "column", (SELECT COUNT(v) FROM cl x WHERE x.c = cols.c) AS count,
             (SELECT COUNT(*) FROM counts y WHERE y.c = cols.c) AS "unique", r.v AS top, r.k AS freq
      FROM (SELECT DISTINCT c FROM cl) cols LEFT JOIN ranked r ON r.c = cols.c AND r.rn = 1)
SELECT * FROM n
UNION ALL
SELECT "column", count, "unique", top, freq, CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE),
       CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE) FROM t
