-- Distinct articles per crawl hour and keyword found as a substring of the lower-cased title.
WITH k AS ({{load_keywords}}),
a AS (SELECT uuid, title, lower(title) AS t, timezone('UTC', CAST(crawled AS TIMESTAMPTZ)) AS crawled_ts,
           date_trunc('hour', timezone('UTC', CAST(crawled AS TIMESTAMPTZ))) + INTERVAL 1 HOUR AS hour,
           timezone('UTC', batch_start) AS batch_start, fetch_category, "language",
           thread.site_type AS site_type, thread.country AS country
    FROM news_articles)
SELECT a.hour, k.keyword, count(DISTINCT a.uuid) AS articles
FROM a JOIN k ON a.t IS NOT NULL AND contains(a.t, k.keyword)
GROUP BY 1, 2
