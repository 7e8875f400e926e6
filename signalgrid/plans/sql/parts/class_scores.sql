-- Per ticker and hour: split, class and rule-based class probabilities p0, p1, p2 with the argmax prediction.
WITH p AS (
    SELECT ticker, hour, split, CASE WHEN label = -1 THEN 2 ELSE label END AS cls,
           CAST(epoch(hour - TIMESTAMP '2025-01-01 00:00:00') / 3600 AS BIGINT) AS h
    FROM ({{split_labels}})
),
q AS (SELECT *, lag(cls) OVER (PARTITION BY ticker ORDER BY hour) AS prev FROM p),
w AS (
    SELECT *,
           CAST(1 + (h * 7) % 10 + CASE WHEN prev = 0 THEN 3 ELSE 0 END AS DOUBLE) AS w0,
           CAST(1 + (h * 11) % 10 + CASE WHEN prev = 1 THEN 3 ELSE 0 END AS DOUBLE) AS w1,
           CAST(1 + (h * 15) % 10 + CASE WHEN prev = 2 THEN 3 ELSE 0 END AS DOUBLE) AS w2
    FROM q
)
SELECT ticker, hour, split, cls,
       w0 / (w0 + w1 + w2) AS p0, w1 / (w0 + w1 + w2) AS p1, w2 / (w0 + w1 + w2) AS p2,
       CASE WHEN w0 >= w1 AND w0 >= w2 THEN 0 WHEN w1 >= w2 THEN 1 ELSE 2 END AS prediction
FROM w
