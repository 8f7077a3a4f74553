-- The earliest 5,000 (hire date, age) points; text dates must be real dates in a known form.
WITH p AS (
  SELECT row_no, age AS y,
    CASE
      WHEN regexp_full_match(hired, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(hired, '%Y-%m-%d')
      WHEN regexp_full_match(hired, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(hired, '%Y-%m-%dT%H:%M:%S')
      WHEN regexp_full_match(hired, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(hired, '%Y/%m/%d')
      WHEN regexp_full_match(hired, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(hired, '%m/%d/%Y')
      WHEN regexp_full_match(hired, '(?i)(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec) [0-9]{1,2}, [0-9]{4}') THEN try_strptime(hired, '%b %d, %Y')
    END AS t
  FROM roster)
SELECT CAST(row_number() OVER (ORDER BY t, row_no) AS INTEGER) AS rank, row_no, t, y
FROM p WHERE t IS NOT NULL AND y IS NOT NULL ORDER BY t, row_no LIMIT 5000
