-- Up, down and steady hours per ticker under thresholds 0.005, 0.01, 0.02 and 0.05.
WITH p AS ({{hourly_price_labels}}),
t AS (SELECT unnest([0.005, 0.01, 0.02, 0.05]) AS threshold)
SELECT ticker, CAST(t.threshold AS DOUBLE) AS threshold,
       count(*) FILTER (WHERE ret_norm > t.threshold) AS up,
       count(*) FILTER (WHERE ret_norm < -t.threshold) AS down,
       count(*) FILTER (WHERE ret_norm IS NULL OR (ret_norm <= t.threshold AND ret_norm >= -t.threshold)) AS steady
FROM p CROSS JOIN t GROUP BY 1, 2
