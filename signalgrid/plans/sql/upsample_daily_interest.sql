-- Each daily level carried to every hour up to the next listed day; the last day gives its 00:00 only.
WITH d AS (
    SELECT keyword, geo, CAST("day" AS TIMESTAMP) AS s,
           lead(CAST("day" AS TIMESTAMP)) OVER (PARTITION BY keyword, geo ORDER BY "day") AS n,
           CAST(CASE WHEN trim(value) = '<1' THEN 0 ELSE CAST(trim(value) AS INTEGER) END AS INTEGER) AS value
    FROM interest_daily
)
SELECT keyword, geo, unnest(generate_series(s, coalesce(n - INTERVAL 1 HOUR, s), INTERVAL 1 HOUR)) AS hour, value
FROM d
