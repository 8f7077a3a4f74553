-- The first 5,000 complete (age, salary, dept) rows by row_no.
SELECT row_no, CAST(age AS DOUBLE) AS x, salary AS y, dept AS series
FROM roster WHERE age IS NOT NULL AND salary IS NOT NULL AND NOT isnan(salary) AND dept IS NOT NULL
ORDER BY row_no LIMIT 5000
