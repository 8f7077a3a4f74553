-- Text columns where more than 10% of values contain a personal-data pattern.
WITH long AS (
  SELECT 'emp_code' AS "column", emp_code AS v FROM roster
  UNION ALL SELECT 'full_name', full_name FROM roster
  UNION ALL SELECT 'email', email FROM roster
  UNION ALL SELECT 'phone', phone FROM roster
  UNION ALL SELECT 'dept', dept FROM roster
  UNION ALL SELECT 'hired', hired FROM roster
  UNION ALL SELECT 'currency', currency FROM roster
  UNION ALL SELECT 'city', city FROM roster
  UNION ALL SELECT 'score_raw', score_raw FROM roster
  UNION ALL SELECT 'notes', notes FROM roster
),
pats AS (SELECT * FROM (VALUES
  ('email', '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}'),
  ('phone', '(?:\+?\d{1,3}[-.\s]?)?\(?\d{2,4}\)?[-.\s]?\d{3,4}[-.\s]?\d{3,4}'),
  ('ssn', '\b\d{3}-\d{2}-\d{4}\b'),
  ('credit_card', '\b(?:\d[ -]*?){13,19}\b'),
  ('ip_address', '\b(?:\d{1,3}\.){3}\d{1,3}\b')) AS p(pii_type, pattern)),
c AS (SELECT l."column", p.pii_type, COUNT(l.v) AS n_values,
             COUNT(*) FILTER (WHERE regexp_matches(l.v, p.pattern)) AS n_match
      FROM long l, pats p GROUP BY l."column", p.pii_type)
SELECT "column", pii_type, n_values, n_match, round_even(100.0 * n_match / n_values, 1) AS match_pct
FROM c WHERE n_values > 0 AND 1.0 * n_match / n_values > 0.1
