-- The article store left by applying every fetch batch in order as upserts keyed by article.
WITH a AS (SELECT uuid, title, lower(title) AS t, timezone('UTC', CAST(crawled AS TIMESTAMPTZ)) AS crawled_ts,
           date_trunc('hour', timezone('UTC', CAST(crawled AS TIMESTAMPTZ))) + INTERVAL 1 HOUR AS hour,
           timezone('UTC', batch_start) AS batch_start, fetch_category, "language",
           thread.site_type AS site_type, thread.country AS country
    FROM news_articles),
l AS (
    SELECT uuid, title, crawled_ts FROM a
    QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY batch_start DESC, fetch_category) = 1
),
g AS (
    SELECT uuid, min(batch_start) AS first_batch, max(batch_start) AS last_batch,
           count(DISTINCT batch_start) AS fetches, list_sort(list(DISTINCT fetch_category)) AS categories
    FROM a GROUP BY uuid
)
SELECT g.uuid, l.title, l.crawled_ts, g.first_batch, g.last_batch, g.fetches, g.categories
FROM g JOIN l ON g.uuid = l.uuid
