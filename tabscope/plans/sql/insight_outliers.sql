-- Outlier cards: values strictly outside the 1.5 x IQR fences in the first ten numeric columns.
WITH long AS (
  SELECT 'age' AS "column", 1 AS position, CAST(age AS DOUBLE) AS v FROM roster
  UNION ALL SELECT 'salary' AS "column", 2 AS position, CASE WHEN isnan(salary) THEN NULL ELSE salary END AS v FROM roster
  UNION ALL SELECT 'tax_paid' AS "column", 3 AS position, CASE WHEN isnan(tax_paid) THEN NULL ELSE tax_paid END AS v FROM roster
  UNION ALL SELECT 'bonus' AS "column", 4 AS position, CASE WHEN isnan(bonus) THEN NULL ELSE bonus END AS v FROM roster
  UNION ALL SELECT 'rating' AS "column", 5 AS position, CASE WHEN isnan(rating) THEN NULL ELSE rating END AS v FROM roster
  UNION ALL SELECT 'hours_week' AS "column", 6 AS position, CASE WHEN isnan(hours_week) THEN NULL ELSE hours_week END AS v FROM roster
),
q AS (SELECT "column", position, COUNT(v) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3
      FROM long GROUP BY "column", position),
e AS (SELECT *, row_number() OVER (ORDER BY position) AS k FROM q WHERE n >= 10 AND q3 <> q1),
f AS (SELECT "column", n, q1, q3, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM e WHERE k <= 10),
c AS (SELECT f.*, (SELECT COUNT(*) FROM long l WHERE l."column" = f."column" AND (l.v < f.lower OR l.v > f.upper)) AS n_outliers FROM f)
SELECT "column", 'outlier' AS type,
       CASE WHEN round_even(100.0 * n_outliers / n, 1) > 5 THEN 'warning' ELSE 'info' END AS severity,
       q1, q3, lower, upper, n_outliers, round_even(100.0 * n_outliers / n, 1) AS pct
FROM c WHERE n_outliers > 0
