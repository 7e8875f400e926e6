-- Article rows crawled less than 6 hours before their fetch batch started, with UTC times.
SELECT uuid, title, lower(title) AS t, timezone('UTC', CAST(crawled AS TIMESTAMPTZ)) AS crawled_ts,
       date_trunc('hour', timezone('UTC', CAST(crawled AS TIMESTAMPTZ))) + INTERVAL 1 HOUR AS hour,
       timezone('UTC', batch_start) AS batch_start, fetch_category, "language",
       thread.site_type AS site_type, thread.country AS country
FROM news_articles
WHERE timezone('UTC', CAST(crawled AS TIMESTAMPTZ)) > timezone('UTC', batch_start) - INTERVAL 6 HOUR
