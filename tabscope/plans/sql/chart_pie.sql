-- Row count and share per department over the first 5,000 rows with a department.
WITH t AS (SELECT dept FROM roster WHERE dept IS NOT NULL ORDER BY row_no LIMIT 5000)
SELECT dept AS x, COUNT(*) AS count, COUNT(*) / (SELECT COUNT(*) FROM t) AS share FROM t GROUP BY dept
