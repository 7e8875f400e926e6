-- On-time English news from three countries per category found by whole-word title search,
-- with title and crawl time of the counted row from the earliest batch, then smallest category.
WITH a AS ({{on_time_articles}}),
tc AS (
    SELECT DISTINCT category, term, trim(regexp_replace(lower(term), '\s+', ' ', 'g')) AS folded
    FROM term_categories WHERE trim(term) <> ''
),
cand AS MATERIALIZED (
    SELECT tc.category, tc.folded, a.uuid, a.title, a.crawled_ts, a.batch_start, a.fetch_category,
           regexp_replace(lower(a.title), '\s+', ' ', 'g') AS ft
    FROM a JOIN tc ON a.title IS NOT NULL AND a.title <> ''
        AND contains(regexp_replace(lower(a.title), '\s+', ' ', 'g'), tc.folded)
    WHERE a."language" = 'english' AND a.site_type = 'news'
      AND a.country IN ('United States', 'United Kingdom', 'Australia')
),
hits AS (
    SELECT DISTINCT category, uuid, title, crawled_ts, batch_start, fetch_category FROM cand
    WHERE regexp_matches(ft, '(^|[^\pL\p{Nd}])' || regexp_escape(folded) || '($|[^\pL\p{Nd}])')
)
SELECT category, uuid, title, crawled_ts AS crawled FROM hits
QUALIFY row_number() OVER (PARTITION BY category, uuid ORDER BY batch_start, fetch_category) = 1
