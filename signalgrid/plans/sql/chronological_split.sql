-- Per ticker, the last ceil(0.15 n) of its n grid hours are test, the rest train.
WITH p AS ({{hourly_price_labels}})
SELECT ticker, hour,
       CASE WHEN row_number() OVER (PARTITION BY ticker ORDER BY hour)
                 > count(*) OVER (PARTITION BY ticker) - ceil(0.15 * count(*) OVER (PARTITION BY ticker))
            THEN 'test' ELSE 'train' END AS split
FROM p
