-- Per symbol and hour: orders open then, their units by side, the latest price and the gain at that price.
WITH o AS ({{load_orders}}),
q AS ({{load_quotes}}),
grid AS (
    SELECT s.symbol, g.hour
    FROM (SELECT DISTINCT symbol FROM o) s,
         generate_series(TIMESTAMP '2025-01-01 00:00:00', TIMESTAMP '2025-06-30 23:00:00', INTERVAL 1 HOUR) g(hour)
),
priced AS (SELECT grid.*, q."close" AS price FROM grid ASOF LEFT JOIN q ON grid.symbol = q.ticker AND grid.hour >= q.ts)
SELECT p.symbol, p.hour, count(o.order_id) AS open_orders,
       coalesce(sum(o.units) FILTER (o.side = 'buy'), 0) AS buy_units,
       coalesce(sum(o.units) FILTER (o.side = 'sell'), 0) AS sell_units,
       any_value(p.price) AS price,
       CASE WHEN count(o.order_id) = 0 THEN 0
            ELSE sum(o.units * (p.price - o.open_price) * CASE WHEN o.side = 'sell' THEN -1 ELSE 1 END) END AS gain
FROM priced p LEFT JOIN o ON o.symbol = p.symbol AND o.open_ts <= p.hour AND (o.close_ts > p.hour OR o.close_ts IS NULL)
GROUP BY 1, 2
