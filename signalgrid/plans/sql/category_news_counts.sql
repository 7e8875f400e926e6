-- Distinct articles per crawl hour and category with a lower-cased term found as a title substring.
WITH terms AS (SELECT DISTINCT category, lower(term) AS term FROM term_categories WHERE term <> ''),
a AS (SELECT uuid, title, lower(title) AS t, timezone('UTC', CAST(crawled AS TIMESTAMPTZ)) AS crawled_ts,
           date_trunc('hour', timezone('UTC', CAST(crawled AS TIMESTAMPTZ))) + INTERVAL 1 HOUR AS hour,
           timezone('UTC', batch_start) AS batch_start, fetch_category, "language",
           thread.site_type AS site_type, thread.country AS country
    FROM news_articles)
SELECT a.hour, terms.category, count(DISTINCT a.uuid) AS articles
FROM a JOIN terms ON a.t IS NOT NULL AND contains(a.t, terms.term)
GROUP BY 1, 2
