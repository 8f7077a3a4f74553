-- All rows by salary descending, missing (null or NaN) last, ties by row_no.
SELECT row_number() OVER (ORDER BY CASE WHEN salary IS NULL OR isnan(salary) THEN 1 ELSE 0 END,
                          CASE WHEN isnan(salary) THEN NULL ELSE salary END DESC, row_no) AS rank,
       row_no, salary
FROM roster
