-- For every ordered pair of roster columns, how many rows keep one dependent value per determinant.
WITH texts AS (
    SELECT row_no, emp_code, full_name, email, phone, dept, age::VARCHAR AS age,
           CASE WHEN NOT isnan(salary) THEN (salary + 0.0)::VARCHAR END AS salary,
           CASE WHEN NOT isnan(tax_paid) THEN (tax_paid + 0.0)::VARCHAR END AS tax_paid,
           CASE WHEN NOT isnan(bonus) THEN (bonus + 0.0)::VARCHAR END AS bonus,
           CASE WHEN NOT isnan(rating) THEN (rating + 0.0)::VARCHAR END AS rating,
           CASE WHEN NOT isnan(hours_week) THEN (hours_week + 0.0)::VARCHAR END AS hours_week,
           remote::VARCHAR AS remote, hired, currency, city, score_raw, notes, updated_at::VARCHAR AS updated_at
    FROM roster
),
cells AS (FROM texts UNPIVOT INCLUDE NULLS (v FOR field IN (COLUMNS(* EXCLUDE row_no)))),
met AS (
    SELECT a.field AS determinant, b.field AS dependent, a.v AS x, b.v AS y, count(*) AS n
    FROM cells a JOIN cells b ON a.row_no = b.row_no AND a.field <> b.field
    WHERE a.v IS NOT NULL
    GROUP BY ALL
),
kept AS (
    SELECT determinant, dependent, sum(n) AS n_rows, count(*) AS n_values, sum(most) AS n_kept
    FROM (SELECT determinant, dependent, x, sum(n) AS n, max(n) AS most FROM met GROUP BY ALL)
    GROUP BY ALL
),
common AS (
    SELECT determinant, dependent, max(n) AS commonest
    FROM (SELECT determinant, dependent, y, sum(n) AS n FROM met GROUP BY ALL)
    GROUP BY ALL
),
fields AS (SELECT DISTINCT field FROM cells)
SELECT a.field AS determinant, b.field AS dependent,
       coalesce(n_rows, 0)::BIGINT AS n_rows, coalesce(n_values, 0)::BIGINT AS n_values, coalesce(n_kept, 0)::BIGINT AS n_kept,
       (n_kept / n_rows)::DOUBLE AS strength, (commonest / n_rows)::DOUBLE AS baseline
FROM fields a JOIN fields b ON a.field <> b.field
LEFT JOIN kept ON kept.determinant = a.field AND kept.dependent = b.field
LEFT JOIN common ON common.determinant = a.field AND common.dependent = b.field
