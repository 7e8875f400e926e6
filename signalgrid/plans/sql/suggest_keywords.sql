-- Words and neighbouring word pairs of titles without a keyword in them, with the large moves of their training hours.
WITH k AS ({{load_keywords}}),
h AS (SELECT hour, count(*) FILTER (label <> 0) AS moves FROM ({{split_labels}}) WHERE split = 'train' GROUP BY hour),
a AS (
    SELECT DISTINCT uuid, date_trunc('hour', timezone('UTC', CAST(crawled AS TIMESTAMPTZ))) + INTERVAL 1 HOUR AS hour,
           regexp_extract_all(lower(title), '[\p{L}\p{Nd}]+') AS w
    FROM news_articles WHERE title IS NOT NULL
),
t AS (
    SELECT uuid, hour, unnest(w) AS term FROM a
    UNION
    SELECT uuid, hour, w[i] || ' ' || w[i + 1] FROM (SELECT uuid, hour, w, unnest(range(1, len(w))) AS i FROM a)
),
n AS (SELECT term, count(DISTINCT uuid) AS articles FROM t JOIN h USING (hour) GROUP BY term),
m AS (SELECT term, count(*) AS hours, sum(moves) AS moves FROM (SELECT DISTINCT term, hour FROM t) JOIN h USING (hour) GROUP BY term)
SELECT term, articles, hours, CAST(moves AS BIGINT) AS moves,
       hours * (SELECT sum(moves) FROM h) / (SELECT count(*) FROM h) AS expected
FROM n JOIN m USING (term)
WHERE NOT EXISTS (SELECT 1 FROM k WHERE contains(term, k.keyword))
