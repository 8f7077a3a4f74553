-- The first 5,000 rows with department, salary and remote flag all present.
SELECT row_no, dept AS x, salary AS y, CASE WHEN remote THEN 'true' ELSE 'false' END AS color
FROM roster WHERE dept IS NOT NULL AND salary IS NOT NULL AND NOT isnan(salary) AND remote IS NOT NULL
ORDER BY row_no LIMIT 5000
