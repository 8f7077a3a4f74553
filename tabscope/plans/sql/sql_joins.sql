-- Per department: rows, mean age, and rows older than that mean.
WITH d AS (SELECT dept, COUNT(*) AS n_rows, AVG(age) AS avg_age FROM roster WHERE dept IS NOT NULL GROUP BY dept)
SELECT d.dept, d.n_rows, d.avg_age, COUNT(*) FILTER (WHERE r.age > d.avg_age) AS n_above
FROM d JOIN roster r ON r.dept = d.dept GROUP BY d.dept, d.n_rows, d.avg_age
