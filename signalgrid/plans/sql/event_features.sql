-- Per ticker and grid hour: label and, at (i-1)*K + (k-1), keyword k's article count at hour - i (i = 1..24).
WITH p AS ({{hourly_price_labels}}),
kw AS ({{load_keywords}}),
c AS ({{hourly_news_counts}}),
hours AS (SELECT DISTINCT hour FROM p),
lags AS (SELECT range AS i FROM range(1, 25)),
cells AS (
    SELECT h.hour, l.i, kw.position,
           CASE WHEN h.hour - to_hours(l.i) < TIMESTAMP '2025-01-01 00:00:00' THEN 0
                ELSE coalesce(c.articles, 0) END AS v
    FROM hours h CROSS JOIN lags l CROSS JOIN kw
    LEFT JOIN c ON c.keyword = kw.keyword AND c.hour = h.hour - to_hours(l.i)
),
f AS (SELECT hour, list(CAST(v AS DOUBLE) ORDER BY i, position) AS features FROM cells GROUP BY hour)
SELECT p.ticker, p.hour, p.label, f.features FROM p JOIN f ON p.hour = f.hour
