-- Daily interest per keyword and region with '<1' read as 0.
SELECT keyword, geo, "day",
       CAST(CASE WHEN trim(value) = '<1' THEN 0 ELSE CAST(trim(value) AS INTEGER) END AS INTEGER) AS value
FROM interest_daily
