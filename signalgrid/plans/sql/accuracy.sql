-- Rows, correct argmax predictions and their share per split.
WITH s AS ({{class_scores}})
SELECT split, count(*) AS "rows", sum(CASE WHEN prediction = cls THEN 1 ELSE 0 END) AS correct,
       sum(CASE WHEN prediction = cls THEN 1 ELSE 0 END) / count(*) AS accuracy
FROM s GROUP BY split
