-- Skew cards: adjusted sample skewness beyond 2 in the first ten numeric columns with 20 values.
WITH long AS (
  SELECT 'age' AS "column", 1 AS position, CAST(age AS DOUBLE) AS v FROM roster
  UNION ALL SELECT 'salary' AS "column", 2 AS position, CASE WHEN isnan(salary) THEN NULL ELSE salary END AS v FROM roster
  UNION ALL SELECT 'tax_paid' AS "column", 3 AS position, CASE WHEN isnan(tax_paid) THEN NULL ELSE tax_paid END AS v FROM roster
  UNION ALL SELECT 'bonus' AS "column", 4 AS position, CASE WHEN isnan(bonus) THEN NULL ELSE bonus END AS v FROM roster
  UNION ALL SELECT 'rating' AS "column", 5 AS position, CASE WHEN isnan(rating) THEN NULL ELSE rating END AS v FROM roster
  UNION ALL SELECT 'hours_week' AS "column", 6 AS position, CASE WHEN isnan(hours_week) THEN NULL ELSE hours_week END AS v FROM roster
),
m AS (SELECT "column", position, COUNT(v) AS n, AVG(v) AS mu FROM long GROUP BY "column", position),
c AS (SELECT m."column", m.position, m.n, AVG(power(l.v - m.mu, 2)) AS m2, AVG(power(l.v - m.mu, 3)) AS m3
      FROM m JOIN long l ON l."column" = m."column" AND l.v IS NOT NULL GROUP BY m."column", m.position, m.n),
e AS (SELECT *, row_number() OVER (ORDER BY position) AS k FROM c WHERE n >= 20),
g AS (SELECT "column", m3 / power(m2, 1.5) * sqrt(n * (n - 1.0)) / (n - 2) AS g FROM e WHERE k <= 10 AND m2 > 0)
SELECT "column", 'skew' AS type, 'info' AS severity, round_even(g, 2) AS skew,
       CASE WHEN g > 0 THEN 'right' ELSE 'left' END AS direction
FROM g WHERE abs(g) > 2
