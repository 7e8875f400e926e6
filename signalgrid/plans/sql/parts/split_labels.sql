-- Hourly price labels with the chronological split (last ceil(0.15 n) hours of a ticker are test).
SELECT *,
       CASE WHEN row_number() OVER (PARTITION BY ticker ORDER BY hour)
                 > count(*) OVER (PARTITION BY ticker) - ceil(0.15 * count(*) OVER (PARTITION BY ticker))
            THEN 'test' ELSE 'train' END AS split
FROM ({{hourly_price_labels}})
