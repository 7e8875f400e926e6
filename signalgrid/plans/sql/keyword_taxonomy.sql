-- Distinct (category, term) pairs with display label and rank of the first stored row in its category.
WITH raw AS (SELECT *, row_number() OVER () AS rn FROM term_categories),
p AS (SELECT category, term, min(rn) AS first_rn FROM raw GROUP BY 1, 2)
SELECT category, replace(category, '_', ' ') AS label, term,
       CAST(row_number() OVER (PARTITION BY category ORDER BY first_rn) AS INTEGER) AS position
FROM p
