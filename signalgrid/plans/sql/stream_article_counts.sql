-- Distinct on-time articles per fetch category.
SELECT fetch_category, count(DISTINCT uuid) AS articles FROM ({{on_time_articles}}) GROUP BY 1
