-- Exact ROC AUC per split: chance a target-1 row outscores a target-0 row, ties one half.
WITH s AS ({{event_scores}}),
d AS (SELECT split, score, sum(target) AS pos, count(*) - sum(target) AS neg FROM s GROUP BY 1, 2),
c AS (SELECT *, sum(pos) OVER (PARTITION BY split ORDER BY score DESC) AS tp FROM d),
a AS (SELECT split, sum(neg * (tp - pos / 2.0)) AS area, sum(pos) AS positives, sum(neg) AS negatives FROM c GROUP BY 1)
SELECT split, CASE WHEN positives * negatives = 0 THEN NULL ELSE area / (positives * negatives) END AS auc,
       CAST(positives AS BIGINT) AS positives, CAST(negatives AS BIGINT) AS negatives
FROM a
