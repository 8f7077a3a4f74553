-- Page 3 at 200 rows per page (500 requested, clamped), with totals.
WITH t AS (SELECT COUNT(*) AS n FROM roster),
p AS (SELECT row_no FROM roster ORDER BY row_no LIMIT 200 OFFSET 400)
SELECT CAST(row_number() OVER (ORDER BY row_no) AS INTEGER) AS page_row, row_no, t.n AS total_rows,
       CAST(ceil(t.n / 200.0) AS BIGINT) AS total_pages
FROM p, t
