-- uses: tidy_records
WITH split AS (
    SELECT id,
        coalesce(scientific_name, genus || ' ' || specific_epithet, genus) AS source_name,
        regexp_split_to_array(source_name, '[ \t\r\n]+') AS words
    FROM tidy_records
), unmarked AS (
    SELECT *, [i FOR i IN range(2, len(words) + 1) IF words[i] NOT IN ('subsp.', 'var.', 'f.')]
        AS places
    FROM split
), counted AS (
    SELECT *, CASE
        WHEN NOT coalesce(regexp_full_match(words[1], '\p{L}+'), false) THEN 0
        WHEN NOT coalesce(regexp_full_match(words[places[1]], '\p{Ll}+'), false) THEN 1
        WHEN NOT coalesce(regexp_full_match(words[places[2]], '\p{Ll}+'), false) THEN 2
        ELSE 3
    END AS name_words
    FROM unmarked
)
SELECT id, source_name,
    if(name_words = 0, NULL, concat_ws(' ',
        upper(words[1][1]) || lower(words[1][2:]),
        if(name_words > 1, words[places[1]], NULL), if(name_words > 2, words[places[2]], NULL)
    )) AS canonical_name,
    name_words,
    if(name_words = 0, NULL, nullif(array_to_string(words[([1] || places)[name_words] + 1:], ' '),
        '')) AS remainder
FROM counted
