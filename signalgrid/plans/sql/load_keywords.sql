-- Keyword list: lines lower-cased, untrimmed, without blank or repeated lines, numbered in line order.
WITH k AS (
    SELECT lower(line) AS keyword, min(line_no) AS first_line
    FROM news_terms
    WHERE trim(regexp_replace(line, '\s', ' ', 'g')) <> ''
    GROUP BY 1
)
SELECT keyword, CAST(row_number() OVER (ORDER BY first_line) AS INTEGER) AS position FROM k
