-- The five earliest distinct orders of each symbol by UTC open time, then ticket.
WITH d AS (SELECT DISTINCT * FROM trade_orders),
t AS (
    SELECT symbol, "order" AS order_id,
           strptime(open_time, '%-m/%-d/%Y %-I:%M:%S %p') - INTERVAL 8 HOUR AS open_ts, command, volume
    FROM d
)
SELECT DISTINCT symbol, order_id, open_ts, command, volume
FROM (SELECT *, dense_rank() OVER (PARTITION BY symbol ORDER BY open_ts, order_id) AS r FROM t)
WHERE r <= 5
