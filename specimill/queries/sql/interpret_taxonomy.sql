-- uses: parse_scientific_names
WITH asked AS (
    SELECT id, canonical_name AS name, split_part(name, ' ', 1) AS first_word, name_words,
        lower(kingdom) AS in_kingdom, lower(family) AS in_family,
        coalesce(source_name, family) IS NOT NULL AS named
    FROM tidy_records JOIN parse_scientific_names USING (id)
), in_genus AS MATERIALIZED (
    -- DuckDB counts bytes, of which a letter has up to four.
    SELECT name, canonical_name AS other, taxon_key
    FROM (SELECT DISTINCT name, first_word FROM asked WHERE name_words > 1)
    JOIN backbone ON split_part(canonical_name, ' ', 1) = first_word
    WHERE contains(canonical_name, ' ') AND levenshtein(name, canonical_name) <= 4
), near AS (
    SELECT name, taxon_key
    FROM (SELECT *, unnest(range(2, len(name) + 2)) AS i FROM in_genus)
    WHERE name[:i - 1] = other[:i - 1]
        AND (name[i + 1:] = other[i + 1:] OR name[i:] = other[i + 1:] OR name[i + 1:] = other[i:])
), found AS (
    SELECT id, 1 AS tier, taxon_key FROM asked JOIN backbone ON canonical_name = name
    UNION ALL
    SELECT id, 2, taxon_key FROM asked JOIN near USING (name)
    UNION ALL
    SELECT id, 3, taxon_key FROM asked JOIN backbone ON canonical_name = first_word
        AND taxon_rank = 'GENUS'
    UNION ALL
    SELECT id, 4, taxon_key FROM asked JOIN backbone ON lower(canonical_name) = in_family
        AND taxon_rank = 'FAMILY'
), best AS (
    SELECT id, tier, min(b.taxon_key) AS matched_key,
        min(coalesce(a.taxon_key, b.taxon_key)) AS final_key,
        count(DISTINCT coalesce(a.taxon_key, b.taxon_key)) = 1 AS agreed
    FROM found
    JOIN asked USING (id)
    JOIN backbone b USING (taxon_key)
    LEFT JOIN backbone a ON a.taxon_key = b.accepted_key
    WHERE in_kingdom IS NULL OR lower(b.kingdom) = in_kingdom
    GROUP BY id, tier
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY tier) = 1
)
SELECT id, if(agreed, ['EXACT', 'FUZZY', 'HIGHER_RANK', 'HIGHER_RANK'][tier], 'NONE') AS match_type,
    if(agreed, matched_key, NULL) AS taxon_key, backbone.taxon_key AS accepted_key,
    canonical_name AS accepted_name, taxon_rank AS rank, kingdom, phylum, class_name, order_name,
    family, genus,
    CASE
        WHEN NOT agreed THEN 'TAXON_AMBIGUOUS'
        WHEN match_type = 'EXACT' OR NOT named THEN ''
        ELSE 'TAXON_' || match_type
    END AS issues
FROM asked
LEFT JOIN best USING (id)
LEFT JOIN backbone ON backbone.taxon_key = if(agreed, final_key, NULL)
