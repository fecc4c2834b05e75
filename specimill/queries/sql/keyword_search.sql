-- uses: kept_records
WITH texts AS (
    SELECT id, regexp_extract_all(lower(concat(locality, ' ', occurrence_remarks)),
        '[\p{L}\p{Nd}]+') AS tokens
    FROM kept_records
), uses AS (
    SELECT id, size, word, count(*) AS f, count(*) OVER (PARTITION BY word) AS n
    FROM (SELECT id, len(tokens) AS size, unnest(tokens) AS word FROM texts)
    WHERE word IN ('marsh', 'nest', 'trap')
    GROUP BY id, size, word
), scored AS (
    SELECT id, count(*)::INT AS matched_words, sum(
        ln(1 + ((SELECT count(*) FROM texts) - n + 0.5) / (n + 0.5))
        * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * size / (SELECT avg(len(tokens)) FROM texts)))
    ) AS score
    FROM uses GROUP BY id
)
SELECT (row_number() OVER (ORDER BY round(score, 6) DESC, id))::INT AS place, * FROM scored
QUALIFY place <= 100
