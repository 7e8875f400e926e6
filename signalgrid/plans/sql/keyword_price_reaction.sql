-- Moves of each ticker in hours with a keyword in the news and in all other hours.
WITH p AS ({{hourly_price_labels}}),
k AS ({{load_keywords}}),
n AS ({{hourly_news_counts}}),
x AS (
    SELECT p.ticker, k.keyword, n.keyword IS NOT NULL AS news, p.label <> 0 AS moved, abs(p.ret_norm) AS size
    FROM p CROSS JOIN k LEFT JOIN n ON n.keyword = k.keyword AND n.hour = p.hour
),
s AS (
    SELECT ticker, keyword,
           count(*) FILTER (news) AS news_hours, count(*) FILTER (news AND moved) AS news_moves, avg(size) FILTER (news) AS news_size,
           count(*) FILTER (NOT news) AS other_hours, count(*) FILTER (NOT news AND moved) AS other_moves, avg(size) FILTER (NOT news) AS other_size
    FROM x GROUP BY 1, 2
)
SELECT *, (news_moves / nullif(news_hours, 0)) / nullif(other_moves / nullif(other_hours, 0), 0) AS lift FROM s
