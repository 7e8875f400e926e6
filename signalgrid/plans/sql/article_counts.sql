-- Distinct articles per fetch category, and overall under a NULL category.
SELECT fetch_category AS category, count(DISTINCT uuid) AS articles FROM news_articles GROUP BY 1
UNION ALL
SELECT NULL AS category, count(DISTINCT uuid) AS articles FROM news_articles
