-- Rows and weekly hours by department and remote flag with subtotals and a grand total.
SELECT CAST(GROUPING(dept) + GROUPING(remote) AS INTEGER) AS level, dept, remote, COUNT(*) AS n, SUM(hours_week) AS hours
FROM roster GROUP BY ROLLUP (dept, remote)
