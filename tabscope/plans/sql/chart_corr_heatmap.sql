-- The full correlation matrix of the first twelve numeric columns; undefined cells are 0.
WITH base AS (
  SELECT row_no,
         CAST(age AS DOUBLE) AS age,
         CASE WHEN isnan(salary) THEN NULL ELSE salary END AS salary,
         CASE WHEN isnan(tax_paid) THEN NULL ELSE tax_paid END AS tax_paid,
         CASE WHEN isnan(bonus) THEN NULL ELSE bonus END AS bonus,
         CASE WHEN isnan(rating) THEN NULL ELSE rating END AS rating,
         CASE WHEN isnan(hours_week) THEN NULL ELSE hours_week END AS hours_week,
         CAST(CAST(remote AS INTEGER) AS DOUBLE) AS remote
  FROM roster
),
long AS (SELECT u.row_no, u.name, u.v FROM (UNPIVOT base ON age, salary, tax_paid, bonus, rating, hours_week, remote INTO NAME name VALUE v) AS u),
names AS (SELECT * FROM (VALUES ('age'), ('salary'), ('tax_paid'), ('bonus'), ('rating'), ('hours_week'), ('remote')) AS t(name)),
pairs AS (SELECT a.name AS col_a, b.name AS col_b FROM names a, names b),
r AS (SELECT a.name AS col_a, b.name AS col_b,
             CASE WHEN COUNT(*) < 2 OR var_pop(a.v) = 0 OR var_pop(b.v) = 0 THEN NULL
                  WHEN a.name = b.name THEN 1.0 ELSE corr(a.v, b.v) END AS r
      FROM long a JOIN long b ON a.row_no = b.row_no GROUP BY a.name, b.name)
SELECT p.col_a, p.col_b, COALESCE(r.r, 0.0) AS r FROM pairs p LEFT JOIN r USING (col_a, col_b)
