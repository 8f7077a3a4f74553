-- Pearson r for each pair of bigint / double roster columns over rows where both are present.
WITH base AS (
  SELECT row_no, CAST(age AS DOUBLE) AS age,
         CASE WHEN isnan(salary) THEN NULL ELSE salary END AS salary,
         CASE WHEN isnan(tax_paid) THEN NULL ELSE tax_paid END AS tax_paid,
         CASE WHEN isnan(bonus) THEN NULL ELSE bonus END AS bonus,
         CASE WHEN isnan(rating) THEN NULL ELSE rating END AS rating,
         CASE WHEN isnan(hours_week) THEN NULL ELSE hours_week END AS hours_week
  FROM roster
),
long AS (
  SELECT u.row_no, u.name, p.pos, u.v
  FROM (UNPIVOT base ON age, salary, tax_paid, bonus, rating, hours_week INTO NAME name VALUE v) AS u
  JOIN (VALUES ('age', 1), ('salary', 2), ('tax_paid', 3), ('bonus', 4), ('rating', 5), ('hours_week', 6)) AS p(name, pos)
    ON p.name = u.name
)
SELECT a.name AS col_a, b.name AS col_b, COUNT(*) AS n,
       CASE WHEN COUNT(*) < 2 OR var_pop(a.v) = 0 OR var_pop(b.v) = 0 THEN NULL ELSE corr(a.v, b.v) END AS r
FROM long a JOIN long b ON a.row_no = b.row_no AND a.pos < b.pos
GROUP BY a.name, b.name
