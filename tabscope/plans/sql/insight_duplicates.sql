-- Rows repeating an earlier row in every analysed column (nulls equal, NaN is null).
WITH c AS (SELECT emp_code, full_name, email, phone, dept, age, CASE WHEN isnan(salary) THEN NULL ELSE salary END AS salary, CASE WHEN isnan(tax_paid) THEN NULL ELSE tax_paid END AS tax_paid, CASE WHEN isnan(bonus) THEN NULL ELSE bonus END AS bonus, CASE WHEN isnan(rating) THEN NULL ELSE rating END AS rating, CASE WHEN isnan(hours_week) THEN NULL ELSE hours_week END AS hours_week, remote, hired, currency, city, score_raw, notes, updated_at FROM roster),
t AS (SELECT (SELECT COUNT(*) FROM c) AS n, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM c)) AS d)
SELECT 'duplicates' AS type, 'warning' AS severity, n - d AS n_duplicates, round_even(100.0 * (n - d) / n, 1) AS pct
FROM t WHERE n - d > 0
