-- uses: kept_records
SELECT id, lower(name) AS collector, arg_min(name, place) AS written, min(place) AS place,
    count(*) AS mentions
FROM (
    SELECT id, place, trim(regexp_replace(piece, '[ \t\r\n]+', ' ', 'g'), ' ') AS name
    FROM (
        SELECT id, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place
        FROM (SELECT id, string_split(recorded_by, '|') AS pieces FROM kept_records)
    )
)
WHERE name <> ''
GROUP BY ALL
