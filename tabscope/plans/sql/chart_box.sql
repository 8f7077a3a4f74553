-- Quartiles, whiskers and outlier counts of the first six numeric roster columns.
WITH long AS (
  SELECT 'age' AS "column", CAST(age AS DOUBLE) AS v FROM roster
  UNION ALL SELECT 'salary', CASE WHEN isnan(salary) THEN NULL ELSE salary END FROM roster
  UNION ALL SELECT 'tax_paid', CASE WHEN isnan(tax_paid) THEN NULL ELSE tax_paid END FROM roster
  UNION ALL SELECT 'bonus', CASE WHEN isnan(bonus) THEN NULL ELSE bonus END FROM roster
  UNION ALL SELECT 'rating', CASE WHEN isnan(rating) THEN NULL ELSE rating END FROM roster
  UNION ALL SELECT 'hours_week', CASE WHEN isnan(hours_week) THEN NULL ELSE hours_week END FROM roster
),
q AS (SELECT "column", COUNT(v) AS n, AVG(v) AS mean, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM long GROUP BY "column")
SELECT q."column", q.n, q.mean, q.q1, q.median, q.q3,
       MIN(l.v) FILTER (WHERE l.v >= q.q1 - 1.5 * (q.q3 - q.q1) AND l.v <= q.q3 + 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       MAX(l.v) FILTER (WHERE l.v >= q.q1 - 1.5 * (q.q3 - q.q1) AND l.v <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
       COUNT(*) FILTER (WHERE l.v < q.q1 - 1.5 * (q.q3 - q.q1) OR l.v > q.q3 + 1.5 * (q.q3 - q.q1)) AS n_outliers
FROM q JOIN long l USING ("column") GROUP BY ALL
