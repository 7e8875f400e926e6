-- One hourly value per keyword, region and hour from the download with the largest seq.
SELECT keyword, geo, timezone('UTC', "date") AS hour,
       CAST(CASE WHEN trim(value) = '<1' THEN 0 ELSE CAST(trim(value) AS INTEGER) END AS INTEGER) AS value
FROM interest_hourly
QUALIFY row_number() OVER (PARTITION BY keyword, geo, "date" ORDER BY seq DESC) = 1
