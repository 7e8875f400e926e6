-- Hours per ticker, split and label.
WITH p AS ({{hourly_price_labels}}),
s AS (
    SELECT ticker, label,
           CASE WHEN row_number() OVER (PARTITION BY ticker ORDER BY hour)
                     > count(*) OVER (PARTITION BY ticker) - ceil(0.15 * count(*) OVER (PARTITION BY ticker))
                THEN 'test' ELSE 'train' END AS split
    FROM p
)
SELECT ticker, split, label, count(*) AS "rows" FROM s GROUP BY 1, 2, 3
