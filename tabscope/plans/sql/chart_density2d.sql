-- Counts on a 20 x 20 grid of age against salary.
WITH p AS (SELECT CAST(age AS DOUBLE) AS x, salary AS y FROM roster WHERE age IS NOT NULL AND salary IS NOT NULL AND NOT isnan(salary)),
e AS (SELECT MIN(x) AS x_lo, MAX(x) AS x_hi, MIN(y) AS y_lo, MAX(y) AS y_hi FROM p)
SELECT CAST(CASE WHEN x_hi = x_lo THEN 1 ELSE LEAST(CAST(floor((x - x_lo) / ((x_hi - x_lo) / 20.0)) AS INTEGER) + 1, 20) END AS INTEGER) AS bx,
       CAST(CASE WHEN y_hi = y_lo THEN 1 ELSE LEAST(CAST(floor((y - y_lo) / ((y_hi - y_lo) / 20.0)) AS INTEGER) + 1, 20) END AS INTEGER) AS "by",
       COUNT(*) AS count
FROM p, e GROUP BY 1, 2
