-- One row per article, category and fetch batch with UTC crawl and publish times.
SELECT DISTINCT uuid, fetch_category, timezone('UTC', batch_start) AS batch_start, title,
       timezone('UTC', CAST(crawled AS TIMESTAMPTZ)) AS crawled_ts,
       timezone('UTC', CAST(published AS TIMESTAMPTZ)) AS published_ts,
       "language", thread.site AS site, thread.site_type AS site_type, thread.country AS country
FROM news_articles
