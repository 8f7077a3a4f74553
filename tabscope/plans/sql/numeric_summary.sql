-- Count, mean, sample std, median (4 dp, half-even) and min / max of each numeric roster column.
WITH long AS (
  SELECT 'age' AS "column", CAST(age AS DOUBLE) AS v FROM roster
  UNION ALL SELECT 'salary', CASE WHEN isnan(salary) THEN NULL ELSE salary END FROM roster
  UNION ALL SELECT 'tax_paid', CASE WHEN isnan(tax_paid) THEN NULL ELSE tax_paid END FROM roster
  UNION ALL SELECT 'bonus', CASE WHEN isnan(bonus) THEN NULL ELSE bonus END FROM roster
  UNION ALL SELECT 'rating', CASE WHEN isnan(rating) THEN NULL ELSE rating END FROM roster
  UNION ALL SELECT 'hours_week', CASE WHEN isnan(hours_week) THEN NULL ELSE hours_week END FROM roster
  UNION ALL SELECT 'remote', CAST(CAST(remote AS INTEGER) AS DOUBLE) FROM roster
)
SELECT "column", COUNT(v) AS count, round_even(AVG(v), 4) AS mean, round_even(STDDEV_SAMP(v), 4) AS std,
       round_even(MEDIAN(v), 4) AS median, MIN(v) AS min, MAX(v) AS max
FROM long GROUP BY "column"
