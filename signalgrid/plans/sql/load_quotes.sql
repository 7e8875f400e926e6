-- Cleaned minute bars: rows with a close, one per ticker and minute, the row stored last winning.
WITH raw AS (SELECT *, row_number() OVER () AS rn FROM fx_quotes),
t AS (
    SELECT ticker,
           make_timestamp(dtyyyymmdd // 10000, (dtyyyymmdd // 100) % 100, dtyyyymmdd % 100,
                          "time" // 10000, ("time" // 100) % 100, "time" % 100) AS ts,
           "open", high, low, "close", vol, rn
    FROM raw WHERE "close" IS NOT NULL
)
SELECT ticker, ts, "open", high, low, "close", vol FROM t
QUALIFY row_number() OVER (PARTITION BY ticker, ts ORDER BY rn DESC) = 1
