-- The first 500 rows in file order, unchanged.
SELECT * FROM roster ORDER BY row_no LIMIT 500
