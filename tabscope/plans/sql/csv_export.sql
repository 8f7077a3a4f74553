-- Roster id, name, department, salary and notes as CSV records: quoted values, empty nulls.
WITH r AS (
  SELECT row_no,
    CASE WHEN row_no IS NULL THEN '' ELSE '"' || CAST(row_no AS VARCHAR) || '"' END || ',' ||
    CASE WHEN full_name IS NULL THEN '' ELSE '"' || replace(full_name, '"', '""') || '"' END || ',' ||
    CASE WHEN dept IS NULL THEN '' ELSE '"' || replace(dept, '"', '""') || '"' END || ',' ||
    CASE WHEN salary IS NULL THEN '' WHEN isnan(salary) THEN '"NaN"'
         ELSE '"' || regexp_replace(CAST(salary AS VARCHAR), '\.0$', '') || '"' END || ',' ||
    CASE WHEN notes IS NULL THEN '' ELSE '"' || replace(notes, '"', '""') || '"' END AS record
  FROM roster)
SELECT CAST(0 AS BIGINT) AS record_no, '"row_no","full_name","dept","salary","notes"' AS record
UNION ALL
SELECT row_number() OVER (ORDER BY row_no), record FROM r
