-- Faults of every feed, one row per feed and problem.
WITH q AS (SELECT *, try_strptime(CAST(dtyyyymmdd AS VARCHAR) || lpad(CAST("time" AS VARCHAR), 6, '0'), '%Y%m%d%H%M%S') AS ts FROM fx_quotes),
daily AS (SELECT keyword, geo, date_diff('day', min(day), max(day)) + 1 - count(DISTINCT day) AS n FROM interest_daily GROUP BY 1, 2),
hourly AS (SELECT seq, max(seq) OVER (PARTITION BY keyword, geo, date) AS last FROM interest_hourly)
SELECT 'fx_quotes' AS feed, 'null_close' AS problem, count(*) AS found FROM fx_quotes WHERE close IS NULL
UNION ALL SELECT 'fx_quotes', 'corrected', count(*) FROM (
    SELECT 1 FROM fx_quotes GROUP BY ticker, dtyyyymmdd, "time" HAVING count(DISTINCT close) > 1)
UNION ALL SELECT 'fx_quotes', 'missing_hour', (SELECT count(DISTINCT ticker) * 4344 FROM fx_quotes) - (
    SELECT count(*) FROM (SELECT DISTINCT ticker, ts FROM q WHERE close IS NOT NULL AND ts = date_trunc('hour', ts)
        AND ts BETWEEN TIMESTAMP '2025-01-01 00:00:00' AND TIMESTAMP '2025-06-30 23:00:00'))
UNION ALL SELECT 'fx_quotes', 'repeated', (SELECT count(*) FROM fx_quotes) - (SELECT count(*) FROM (SELECT DISTINCT * FROM fx_quotes))
UNION ALL SELECT 'trade_orders', 'open', count(*) FROM trade_orders WHERE contains(close_time, '1/1/0001 12:00:00 AM')
UNION ALL SELECT 'trade_orders', 'bad_time', count(*) FROM trade_orders WHERE try_strptime(open_time, '%m/%d/%Y %I:%M:%S %p') IS NULL
UNION ALL SELECT 'trade_orders', 'repeated', (SELECT count(*) FROM trade_orders) - (SELECT count(*) FROM (SELECT DISTINCT * FROM trade_orders))
UNION ALL SELECT 'news_articles', 'no_title', count(*) FROM news_articles WHERE coalesce(title, '') = ''
UNION ALL SELECT 'news_articles', 'late', count(*) FROM news_articles
    WHERE CAST(crawled AS TIMESTAMPTZ) <= batch_start - INTERVAL 6 HOUR
UNION ALL SELECT 'news_articles', 'refetched', count(*) - count(DISTINCT uuid) FROM news_articles
UNION ALL SELECT 'interest_daily', 'missing_day', CAST(coalesce(sum(n), 0) AS BIGINT) FROM daily
UNION ALL SELECT 'interest_hourly', 'replaced', count(*) FROM hourly WHERE seq < last
