-- Per ticker and hour: split, event target and score m / (m + 1) for m articles counted in the hour before.
WITH p AS ({{split_labels}}),
c AS (SELECT hour + INTERVAL 1 HOUR AS hour, sum(articles) AS m FROM ({{hourly_news_counts}}) GROUP BY hour)
SELECT p.ticker, p.hour, p.split, CAST(abs(p.label) AS INTEGER) AS target,
       CAST(coalesce(c.m, 0) AS DOUBLE) / (coalesce(c.m, 0) + 1) AS score
FROM p LEFT JOIN c ON p.hour = c.hour
