-- Every score series over the union of all series' hours; NULL where a series has no row.
WITH s AS ({{hourly_interest_scores}}),
hours AS (SELECT DISTINCT hour FROM s),
series AS (SELECT DISTINCT keyword, geo FROM s)
SELECT series.keyword, series.geo, hours.hour, s.score
FROM series CROSS JOIN hours
LEFT JOIN s ON s.keyword = series.keyword AND s.geo = series.geo AND s.hour = hours.hour
