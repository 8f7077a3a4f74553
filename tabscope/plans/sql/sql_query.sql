-- Per department (null its own group): rows, mean age and longest week.
SELECT dept, COUNT(*) AS n, AVG(age) AS avg_age, MAX(hours_week) AS max_hours FROM roster GROUP BY dept
