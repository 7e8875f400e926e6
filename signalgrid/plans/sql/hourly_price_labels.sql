-- Hourly close, forward return and direction label per ticker over 2025-01-01 .. 2025-06-30 23:00.
WITH raw AS (
    SELECT ticker, dtyyyymmdd, "time", "close", row_number() OVER () AS rn FROM fx_quotes
),
tickers AS (SELECT DISTINCT ticker FROM fx_quotes),
grid AS (
    SELECT t.ticker, g.hour
    FROM tickers t,
         generate_series(TIMESTAMP '2025-01-01 00:00:00', TIMESTAMP '2025-06-30 23:00:00', INTERVAL 1 HOUR) g(hour)
),
bars AS (
    SELECT ticker,
           make_timestamp(dtyyyymmdd // 10000, (dtyyyymmdd // 100) % 100, dtyyyymmdd % 100,
                          "time" // 10000, ("time" // 100) % 100, "time" % 100) AS hour,
           "close",
           row_number() OVER (PARTITION BY ticker, dtyyyymmdd, "time" ORDER BY rn DESC) AS pick
    FROM raw
    WHERE "time" % 10000 = 0 AND dtyyyymmdd BETWEEN 20250101 AND 20250630
),
sampled AS (
    SELECT g.ticker, g.hour, b."close",
           CAST(epoch(g.hour - TIMESTAMP '2025-01-01 00:00:00') / 3600 AS BIGINT) AS k
    FROM grid g LEFT JOIN (SELECT * FROM bars WHERE pick = 1) b ON g.ticker = b.ticker AND g.hour = b.hour
),
nb AS (
    SELECT *,
           last_value("close" IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv,
           last_value(CASE WHEN "close" IS NOT NULL THEN k END IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pk,
           first_value("close" IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY k ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nv,
           first_value(CASE WHEN "close" IS NOT NULL THEN k END IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY k ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nk
    FROM sampled
),
filled AS (
    SELECT ticker, hour, k,
           CASE WHEN "close" IS NOT NULL THEN "close"
                WHEN pk IS NULL THEN NULL
                WHEN nk IS NULL THEN pv
                ELSE (nv - pv) / CAST(nk - pk AS DOUBLE) * CAST(k - pk AS DOUBLE) + pv END AS "close"
    FROM nb
),
rets AS (
    SELECT ticker, hour, "close",
           lead("close") OVER (PARTITION BY ticker ORDER BY k) - "close" AS ret,
           lead("close") OVER (PARTITION BY ticker ORDER BY k) AS nxt
    FROM filled
),
ranged AS (
    SELECT *, max(ret) OVER (PARTITION BY ticker) - min(ret) OVER (PARTITION BY ticker) AS rng FROM rets
),
normed AS (
    SELECT ticker, hour, "close", ret,
           CASE WHEN nxt = 0 THEN NULL ELSE ret / nxt * 100 END AS ret_pct,
           CASE WHEN rng = 0 THEN NULL ELSE ret / rng END AS ret_norm
    FROM ranged
)
SELECT ticker, hour, "close", ret, ret_pct, ret_norm,
       CAST(CASE WHEN ret_norm > 0.01 THEN 1 WHEN ret_norm < -0.01 THEN -1 ELSE 0 END AS INTEGER) AS label
FROM normed
