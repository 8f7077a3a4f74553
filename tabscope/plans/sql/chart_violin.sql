-- Gaussian kernel density of salary at 50 evenly spaced points (Silverman bandwidth).
WITH v AS (SELECT salary AS x FROM roster WHERE salary IS NOT NULL AND NOT isnan(salary)),
s AS (SELECT COUNT(*) AS n, MIN(x) AS lo, MAX(x) AS hi, STDDEV_SAMP(x) AS sd,
             quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr FROM v),
h AS (SELECT *, 0.9 * CASE WHEN iqr > 0 THEN LEAST(sd, iqr / 1.34) ELSE sd END * power(n, -0.2) AS bw FROM s),
p AS (SELECT CAST(i + 1 AS INTEGER) AS point, lo + i * (hi - lo) / 49.0 AS x FROM h, range(0, 50) t(i)
      WHERE hi > lo AND bw > 0)
SELECT p.point, p.x, SUM(exp(-0.5 * power((p.x - v.x) / h.bw, 2))) / (h.n * h.bw * sqrt(2 * pi())) AS density
FROM p, v, h GROUP BY p.point, p.x, h.n, h.bw
UNION ALL
SELECT 1, lo, CAST(NULL AS DOUBLE) FROM h WHERE n > 0 AND (hi = lo OR NOT bw > 0)
