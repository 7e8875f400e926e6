-- Articles per keyword over the grid hours, 0 for keywords never matched.
WITH k AS ({{load_keywords}}),
c AS ({{hourly_news_counts}}),
s AS (
    SELECT keyword, sum(articles) AS total FROM c
    WHERE hour BETWEEN TIMESTAMP '2025-01-01 00:00:00' AND TIMESTAMP '2025-06-30 23:00:00'
    GROUP BY keyword
)
SELECT k.keyword, k.position, CAST(coalesce(s.total, 0) AS BIGINT) AS total
FROM k LEFT JOIN s ON k.keyword = s.keyword
