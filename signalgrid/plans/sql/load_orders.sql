-- One row per order ticket with UTC times (server time minus 8 hours), the row stored last winning.
WITH raw AS (SELECT *, row_number() OVER () AS rn FROM trade_orders),
t AS (
    SELECT "order" AS order_id, symbol, lower(command) AS side, volume AS lots, volume * 100000 AS units,
           try_strptime(open_time, '%-m/%-d/%Y %-I:%M:%S %p') - INTERVAL 8 HOUR AS open_ts,
           CASE WHEN contains(close_time, '1/1/0001 12:00:00 AM') THEN NULL
                ELSE try_strptime(close_time, '%-m/%-d/%Y %-I:%M:%S %p') - INTERVAL 8 HOUR END AS close_ts,
           open_price, close_price, profit, rn, close_time
    FROM raw
)
SELECT order_id, symbol, side, lots, units, open_ts, close_ts, open_price, close_price, profit
FROM t
WHERE open_ts IS NOT NULL AND (close_ts IS NOT NULL OR contains(close_time, '1/1/0001 12:00:00 AM'))
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY rn DESC) = 1
