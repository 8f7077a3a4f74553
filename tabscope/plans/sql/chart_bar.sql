-- Mean age per department, the 20 highest (nulls last, ties by name).
WITH g AS (SELECT dept AS x, AVG(age) AS y FROM roster WHERE dept IS NOT NULL GROUP BY dept),
r AS (SELECT x, y, row_number() OVER (ORDER BY y DESC NULLS LAST, x ASC) AS rank FROM g)
SELECT CAST(rank AS INTEGER) AS rank, x, y FROM r WHERE rank <= 20
