-- Daily level times the latest hourly value (0 when absent) per series and hour of the daily span.
WITH up AS ({{upsample_daily_interest}}),
h AS ({{load_interest_hourly}})
SELECT up.keyword, up.geo, up.hour, CAST(up.value AS BIGINT) * CAST(coalesce(h.value, 0) AS BIGINT) AS score
FROM up LEFT JOIN h ON up.keyword = h.keyword AND up.geo = h.geo AND up.hour = h.hour
