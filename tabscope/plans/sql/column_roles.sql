-- Role of each analysed roster column: numeric, temporal, categorical or text, with the date share.
WITH c AS (SELECT * FROM (VALUES
  ('emp_code', 1, 's', (SELECT COUNT(DISTINCT emp_code) FROM roster), (SELECT COUNT(CASE
      WHEN regexp_full_match(emp_code, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(emp_code, '%Y-%m-%d')
      WHEN regexp_full_match(emp_code, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(emp_code, '%Y-%m-%dT%H:%M:%S')
      WHEN regexp_full_match(emp_code, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(emp_code, '%Y/%m/%d')
      WHEN regexp_full_match(emp_code, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(emp_code, '%m/%d/%Y')
      WHEN regexp_full_match(emp_code, '(?i)(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec) [0-9]{1,2}, [0-9]{4}') THEN try_strptime(emp_code, '%b %d, %Y')
    END) FROM roster)),
  ('full_name', 2, 's', (SELECT COUNT(DISTINCT full_name) FROM roster), (SELECT COUNT(CASE
      WHEN regexp_full_match(full_name, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(full_name, '%Y-%m-%d')
      WHEN regexp_full_match(full_name, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(full_name, '%Y-%m-%dT%H:%M:%S')
      WHEN regexp_full_match(full_name, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(full_name, '%Y/%m/%d')
      WHEN regexp_full_match(full_name, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(full_name, '%m/%d/%Y')
      WHEN regexp_full_match(full_name, '(?i)(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec) [0-9]{1,2}, [0-9]{4}') THEN try_strptime(full_name, '%b %d, %Y')
    END) FROM roster)),
  ('email', 3, 's', (SELECT COUNT(DISTINCT email) FROM roster), (SELECT COUNT(CASE
      WHEN regexp_full_match(email, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(email, '%Y-%m-%d')
      WHEN regexp_full_match(email, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(email, '%Y-%m-%dT%H:%M:%S')
      WHEN regexp_full_match(email, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(email, '%Y/%m/%d')
      WHEN regexp_full_match(email, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(email, '%m/%d/%Y')
      WHEN regexp_full_match(email, '(?i)(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec) [0-9]{1,2}, [0-9]{4}') THEN try_strptime(email, '%b %d, %Y')
    END) FROM roster)),
  ('phone', 4, 's', (SELECT COUNT(DISTINCT phone) FROM roster), (SELECT COUNT(CASE
      WHEN regexp_full_match(phone, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(phone, '%Y-%m-%d')
      WHEN regexp_full_match(phone, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(phone, '%Y-%m-%dT%H:%M:%S')
      WHEN regexp_full_match(phone, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(phone, '%Y/%m/%d')
      WHEN regexp_full_match(phone, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(phone, '%m/%d/%Y')
      WHEN regexp_full_match(phone, '(?i)(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec) [0-9]{1,2}, [0-9]{4}') THEN try_strptime(phone, '%b %d, %Y')
    END) FROM roster)),
  ('dept', 5, 's', (SELECT COUNT(DISTINCT dept) FROM roster), (SELECT COUNT(CASE
      WHEN regexp_full_match(dept, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(dept, '%Y-%m-%d')
      WHEN regexp_full_match(dept, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(dept, '%Y-%m-%dT%H:%M:%S')
      WHEN regexp_full_match(dept, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(dept, '%Y/%m/%d')
      WHEN regexp_full_match(dept, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(dept, '%m/%d/%Y')
      WHEN regexp_full_match(dept, '(?i)(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec) [0-9]{1,2}, [0-9]{4}') THEN try_strptime(dept, '%b %d, %Y')
    END) FROM roster)),
  ('age', 6, 'n', (SELECT COUNT(DISTINCT age) FROM roster), NULL),
  ('salary', 7, 'd', (SELECT COUNT(DISTINCT salary) FILTER (WHERE NOT isnan(salary)) FROM roster), NULL),
  ('tax_paid', 8, 'd', (SELECT COUNT(DISTINCT tax_paid) FILTER (WHERE NOT isnan(tax_paid)) FROM roster), NULL),
  ('bonus', 9, 'd', (SELECT COUNT(DISTINCT bonus) FILTER (WHERE NOT isnan(bonus)) FROM roster), NULL),
  ('rating', 10, 'd', (SELECT COUNT(DISTINCT rating) FILTER (WHERE NOT isnan(rating)) FROM roster), NULL),
  ('hours_week', 11, 'd', (SELECT COUNT(DISTINCT hours_week) FILTER (WHERE NOT isnan(hours_week)) FROM roster), NULL),
  ('remote', 12, 'n', (SELECT COUNT(DISTINCT remote) FROM roster), NULL),
  ('hired', 13, 's', (SELECT COUNT(DISTINCT hired) FROM roster), (SELECT COUNT(CASE
      WHEN regexp_full_match(hired, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(hired, '%Y-%m-%d')
      WHEN regexp_full_match(hired, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(hired, '%Y-%m-%dT%H:%M:%S')
      WHEN regexp_full_match(hired, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(hired, '%Y/%m/%d')
      WHEN regexp_full_match(hired, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(hired, '%m/%d/%Y')
      WHEN regexp_full_match(hired, '(?i)(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec) [0-9]{1,2}, [0-9]{4}') THEN try_strptime(hired, '%b %d, %Y')
    END) FROM roster)),
  ('currency', 14, 's', (SELECT COUNT(DISTINCT currency) FROM roster), (SELECT COUNT(CASE
      WHEN regexp_full_match(currency, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(currency, '%Y-%m-%d')
      WHEN regexp_full_match(currency, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(currency, '%Y-%m-%dT%H:%M:%S')
      WHEN regexp_full_match(currency, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(currency, '%Y/%m/%d')
      WHEN regexp_full_match(currency, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(currency, '%m/%d/%Y')
      WHEN regexp_full_match(currency, '(?i)(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec) [0-9]{1,2}, [0-9]{4}') THEN try_strptime(currency, '%b %d, %Y')
    END) FROM roster)),
  ('city', 15, 's', (SELECT COUNT(DISTINCT city) FROM roster), (SELECT COUNT(CASE
      WHEN regexp_full_match(city, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(city, '%Y-%m-%d')
      WHEN regexp_full_match(city, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(city, '%Y-%m-%dT%H:%M:%S')
      WHEN regexp_full_match(city, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(city, '%Y/%m/%d')
      WHEN regexp_full_match(city, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(city, '%m/%d/%Y')
      WHEN regexp_full_match(city, '(?i)(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec) [0-9]{1,2}, [0-9]{4}') THEN try_strptime(city, '%b %d, %Y')
    END) FROM roster)),
  ('score_raw', 16, 's', (SELECT COUNT(DISTINCT score_raw) FROM roster), (SELECT COUNT(CASE
      WHEN regexp_full_match(score_raw, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(score_raw, '%Y-%m-%d')
      WHEN regexp_full_match(score_raw, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(score_raw, '%Y-%m-%dT%H:%M:%S')
      WHEN regexp_full_match(score_raw, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(score_raw, '%Y/%m/%d')
      WHEN regexp_full_match(score_raw, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(score_raw, '%m/%d/%Y')
      WHEN regexp_full_match(score_raw, '(?i)(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec) [0-9]{1,2}, [0-9]{4}') THEN try_strptime(score_raw, '%b %d, %Y')
    END) FROM roster)),
  ('notes', 17, 's', (SELECT COUNT(DISTINCT notes) FROM roster), (SELECT COUNT(CASE
      WHEN regexp_full_match(notes, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(notes, '%Y-%m-%d')
      WHEN regexp_full_match(notes, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(notes, '%Y-%m-%dT%H:%M:%S')
      WHEN regexp_full_match(notes, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(notes, '%Y/%m/%d')
      WHEN regexp_full_match(notes, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(notes, '%m/%d/%Y')
      WHEN regexp_full_match(notes, '(?i)(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec) [0-9]{1,2}, [0-9]{4}') THEN try_strptime(notes, '%b %d, %Y')
    END) FROM roster)),
  ('updated_at', 18, 't', (SELECT COUNT(DISTINCT updated_at) FROM roster), NULL)
) AS t("column", position, kind, distinct_count, n_dates)),
n AS (SELECT COUNT(*) AS n_rows FROM roster)
SELECT "column", CAST(position AS INTEGER) AS position,
       CASE WHEN kind = 'n' OR kind = 'd' THEN 'numeric'
            WHEN kind = 't' THEN 'temporal'
            WHEN kind = 's' AND 1.0 * n_dates / GREATEST(n_rows, 1) > 0.8 THEN 'temporal'
            WHEN distinct_count <= 20 OR 1.0 * distinct_count / GREATEST(n_rows, 1) < 0.05 THEN 'categorical'
            ELSE 'text' END AS role,
       CASE WHEN kind = 's' THEN (CASE WHEN n_rows = 0 THEN 0.0 ELSE round_even(100.0 * n_dates / n_rows, 1) END) END AS date_pct
FROM c, n
