-- The overview card.
SELECT 'overview' AS type, CASE WHEN COUNT(*) > 0 THEN 'info' ELSE 'warning' END AS severity,
       COUNT(*) AS n_rows, 18 AS n_columns
FROM roster
