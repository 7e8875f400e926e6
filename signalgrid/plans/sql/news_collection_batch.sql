-- The search of search_news over rows crawled in (2025-03-15 06:00, 2025-03-15 12:00].
WITH a AS (SELECT uuid, title, lower(title) AS t, timezone('UTC', CAST(crawled AS TIMESTAMPTZ)) AS crawled_ts,
           date_trunc('hour', timezone('UTC', CAST(crawled AS TIMESTAMPTZ))) + INTERVAL 1 HOUR AS hour,
           timezone('UTC', batch_start) AS batch_start, fetch_category, "language",
           thread.site_type AS site_type, thread.country AS country
    FROM news_articles),
tc AS (
    SELECT DISTINCT category, term, trim(regexp_replace(lower(term), '\s+', ' ', 'g')) AS folded
    FROM term_categories WHERE trim(term) <> ''
),
cand AS MATERIALIZED (
    SELECT tc.category, tc.folded, a.uuid, regexp_replace(lower(a.title), '\s+', ' ', 'g') AS ft
    FROM a JOIN tc ON a.title IS NOT NULL AND a.title <> ''
        AND contains(regexp_replace(lower(a.title), '\s+', ' ', 'g'), tc.folded)
    WHERE a."language" = 'english' AND a.site_type = 'news'
  AND a.country IN ('United States', 'United Kingdom', 'Australia')
  AND a.crawled_ts > TIMESTAMP '2025-03-15 06:00:00' AND a.crawled_ts <= TIMESTAMP '2025-03-15 12:00:00'
)
SELECT DISTINCT category, uuid FROM cand
WHERE regexp_matches(ft, '(^|[^\pL\p{Nd}])' || regexp_escape(folded) || '($|[^\pL\p{Nd}])')
