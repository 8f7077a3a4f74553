-- Rank by age within department (nulls last), previous row and running count in file order.
SELECT row_no,
       rank() OVER (PARTITION BY dept ORDER BY age DESC NULLS LAST) AS age_rank,
       lag(row_no) OVER (PARTITION BY dept ORDER BY row_no) AS prev_row_no,
       COUNT(*) OVER (PARTITION BY dept ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_count
FROM roster WHERE dept IS NOT NULL
