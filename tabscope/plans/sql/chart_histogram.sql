-- Twenty equal-width salary bins from min to max; the last bin is closed.
WITH v AS (SELECT salary AS x FROM roster WHERE salary IS NOT NULL AND NOT isnan(salary)),
e AS (SELECT MIN(x) AS m, MAX(x) AS x_hi, (MAX(x) - MIN(x)) / 20.0 AS w FROM v),
b AS (SELECT LEAST(CAST(floor((x - m) / w) AS INTEGER) + 1, 20) AS bin FROM v, e WHERE x_hi > m),
grid AS (SELECT CAST(i AS INTEGER) AS bin FROM range(1, 21) t(i))
SELECT g.bin, e.m + (g.bin - 1) * e.w AS lo, CASE WHEN g.bin = 20 THEN e.x_hi ELSE e.m + g.bin * e.w END AS hi,
       (SELECT COUNT(*) FROM b WHERE b.bin = g.bin) AS count
FROM grid g, e WHERE e.x_hi > e.m
UNION ALL
SELECT 1, m, x_hi, (SELECT COUNT(*) FROM v) FROM e WHERE x_hi = m
