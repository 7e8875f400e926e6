-- Hourly interest of the monetary_policy terms in region US over February 2025, later download winning.
WITH terms AS (SELECT DISTINCT lower(trim(term)) AS keyword FROM term_categories WHERE category = 'monetary_policy')
SELECT keyword, geo, timezone('UTC', "date") AS hour,
       CAST(CASE WHEN trim(value) = '<1' THEN 0 ELSE CAST(trim(value) AS INTEGER) END AS INTEGER) AS value
FROM interest_hourly
WHERE keyword IN (SELECT keyword FROM terms) AND geo = 'US'
  AND timezone('UTC', "date") BETWEEN TIMESTAMP '2025-02-01 00:00:00' AND TIMESTAMP '2025-02-28 23:00:00'
QUALIFY row_number() OVER (PARTITION BY keyword, geo, "date" ORDER BY seq DESC) = 1
