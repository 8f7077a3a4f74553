-- The chosen columns that exist, in table order.
SELECT row_no, dept, age, salary FROM roster
