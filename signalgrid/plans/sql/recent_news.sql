-- Articles crawled in (2025-03-15 06:00, 2025-03-15 12:00] with first crawl and its title.
WITH a AS (SELECT uuid, title, lower(title) AS t, timezone('UTC', CAST(crawled AS TIMESTAMPTZ)) AS crawled_ts,
           date_trunc('hour', timezone('UTC', CAST(crawled AS TIMESTAMPTZ))) + INTERVAL 1 HOUR AS hour,
           timezone('UTC', batch_start) AS batch_start, fetch_category, "language",
           thread.site_type AS site_type, thread.country AS country
    FROM news_articles)
SELECT uuid, crawled_ts, title FROM a
WHERE crawled_ts > TIMESTAMP '2025-03-15 06:00:00' AND crawled_ts <= TIMESTAMP '2025-03-15 12:00:00'
QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY crawled_ts, batch_start, fetch_category) = 1
