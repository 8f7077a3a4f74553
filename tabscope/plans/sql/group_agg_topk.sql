-- Salary by department under each builder aggregate; the 50 largest groups per aggregate.
WITH s AS (SELECT dept AS x, CASE WHEN isnan(salary) THEN NULL ELSE salary END AS v FROM roster WHERE dept IS NOT NULL),
g AS (
  SELECT x, CAST(AVG(v) AS DOUBLE) AS mean, CAST(COALESCE(SUM(v), 0) AS DOUBLE) AS sum,
         CAST(COUNT(v) AS DOUBLE) AS count, CAST(MEDIAN(v) AS DOUBLE) AS median,
         CAST(MIN(v) AS DOUBLE) AS min, CAST(MAX(v) AS DOUBLE) AS max
  FROM s GROUP BY x
),
l AS (SELECT * FROM g UNPIVOT INCLUDE NULLS (y FOR agg IN (mean, sum, count, median, min, max))),
r AS (SELECT agg, x, y, row_number() OVER (PARTITION BY agg ORDER BY y DESC NULLS LAST, x ASC) AS rank FROM l)
SELECT agg, CAST(rank AS INTEGER) AS rank, x, y FROM r WHERE rank <= 50
