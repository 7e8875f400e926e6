-- Buy and sell units per symbol and hour-ending bucket of the UTC open time; open orders left out.
WITH t AS (
    SELECT symbol, command, volume * 100000 AS units,
           date_trunc('hour', strptime(open_time, '%-m/%-d/%Y %-I:%M:%S %p') - INTERVAL 8 HOUR) + INTERVAL 1 HOUR AS hour
    FROM trade_orders
    WHERE NOT contains(close_time, '1/1/0001 12:00:00 AM')
)
SELECT symbol, hour,
       sum(CASE WHEN command = 'Sell' THEN units END) AS sell_volume,
       sum(CASE WHEN command = 'Buy' THEN units END) AS buy_volume
FROM t GROUP BY symbol, hour
