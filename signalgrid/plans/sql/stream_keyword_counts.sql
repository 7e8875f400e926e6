-- Distinct on-time articles per crawl hour and keyword found as a title substring.
WITH k AS ({{load_keywords}}),
a AS ({{on_time_articles}})
SELECT a.hour, k.keyword, count(DISTINCT a.uuid) AS articles
FROM a JOIN k ON a.t IS NOT NULL AND contains(a.t, k.keyword)
GROUP BY 1, 2
