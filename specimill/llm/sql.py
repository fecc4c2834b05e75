"""DuckDB SQL reference implementations of selected corpus queries, used as test oracles."""

from specimill.llm.queries import SITE_RULES
from specimill.llm.urls import EXPOSED_CREDENTIAL_PATTERN, SPAM_HOST_PATTERN

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^ \t-\r]+')"

SUBSTRING_DEDUP_SQL = f"""
WITH split AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT doc_id, {_WORDS_SQL} AS words FROM documents)
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS phrase FROM split
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
    QUALIFY count(*) OVER ahead = 13
), repeats AS (
    SELECT doc_id, place FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY phrase)
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + 13)) AS place, true AS gone FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (gone IS NULL), '')) AS kept_sha256
FROM documents LEFT JOIN split USING (doc_id) LEFT JOIN removed USING (doc_id, place)
GROUP BY doc_id
"""

QUALITY_VERDICTS_SQL = rf"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, {_WORDS_SQL} AS words,
        regexp_extract_all(coalesce(text, ''), '[^\n]*[^ \t-\r][^\n]*') AS lines
    FROM documents
), split AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS phrase FROM split
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
    QUALIFY count(*) OVER ahead = 8
), repeats AS (
    SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), repeated AS (
    SELECT doc_id, count(DISTINCT covered) AS n
    FROM (SELECT doc_id, unnest(range(place, place + 8)) AS covered FROM repeats) GROUP BY doc_id
), counted AS (
    SELECT doc_id, len(words) AS n_words, len(lines) AS n_lines,
        length(regexp_replace(body, '[ \t-\r]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(regexp_extract_all(body, '[A-Z]')) AS n_capitals,
        len(regexp_extract_all(body, '[0-9]')) AS n_digits,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words
    FROM texts LEFT JOIN repeated USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
    NOT base_failed AND 2 * n_dup_lines <= n_lines AND 10 * n_symbols <= n_words
        AND 5 * n_capitals <= 2 * word_chars AND 2 * n_digits <= word_chars
        AND word_chars BETWEEN 2 * n_words AND 15 * n_words AS kept
FROM counted
"""

# This query normalizes the URL variants present in the table: schemes, "www.", trailing slashes,
# fragments and tracking parameters.
URL_VERDICTS_SQL = f"""
WITH parsed AS (
    SELECT page_id, regexp_extract(url, '://[^?#]*[?]([^#]*)', 1) AS query,
        contains(url, '://') AND (regexp_matches(url, '{SPAM_HOST_PATTERN}')
            OR regexp_matches(html, '{EXPOSED_CREDENTIAL_PATTERN}')) AS reported,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), marked AS (
    SELECT *, coalesce(bool_or(reported) OVER same_page, false) AS listed FROM parsed
    WINDOW same_page AS (PARTITION BY regexp_replace(host, '^www[.]', ''), rtrim(path, '/'),
        list_sort([p FOR p IN split(query, '&') IF p !~ '|(utm_[a-z]+|ref)=.*']))
), rules (verdict, site, prefix) AS (
    VALUES {", ".join(f"('{r.verdict}', '{r.host}', '{r.path}')" for r in SITE_RULES)}
)
SELECT page_id, host, path, site || prefix AS rule,
    coalesce(rules.verdict, if(listed, 'block', 'allow')) AS verdict, listed
FROM marked LEFT JOIN rules ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(site || prefix) DESC) = 1
"""
