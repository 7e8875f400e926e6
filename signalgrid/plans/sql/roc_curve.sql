-- ROC points per split at each distinct score of the news-volume event score, plus a start row.
WITH s AS ({{event_scores}}),
d AS (SELECT split, score, sum(target) AS pos, count(*) - sum(target) AS neg FROM s GROUP BY 1, 2),
t AS (SELECT split, sum(pos) AS np, sum(neg) AS nn FROM d GROUP BY 1),
c AS (
    SELECT split, score,
           sum(pos) OVER (PARTITION BY split ORDER BY score DESC) AS tp,
           sum(neg) OVER (PARTITION BY split ORDER BY score DESC) AS fp
    FROM d
)
SELECT c.split, c.score AS threshold,
       CASE WHEN t.nn = 0 THEN NULL ELSE fp / t.nn END AS fpr,
       CASE WHEN t.np = 0 THEN NULL ELSE tp / t.np END AS tpr
FROM c JOIN t ON c.split = t.split
UNION ALL
SELECT split, NULL, CASE WHEN nn = 0 THEN NULL ELSE 0.0 END, CASE WHEN np = 0 THEN NULL ELSE 0.0 END FROM t
