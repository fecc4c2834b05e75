-- uses: archive_to_index_measurements
WITH hits AS (
    SELECT o.*, string_split(d.issues, ',') AS codes
    FROM interpreted_occurrences o
    JOIN interpret_temporal t USING (id)
    JOIN archive_to_index_measurements d USING (id)
    WHERE kingdom = 'Animalia' AND t.date_start <= DATE '2020-12-31'
        AND t.date_end >= DATE '1990-01-01'
        AND latitude BETWEEN -50 AND 70 AND (longitude >= 20 OR longitude <= -100)
        AND id IN (SELECT id FROM interpret_multimedia WHERE type = 'IMAGE')
)
SELECT field, coalesce(found, '') AS value, count(*) AS records
FROM (
    SELECT unnest(['basis_of_record', 'country_code', 'family', 'year']) AS field,
        unnest([basis_of_record, country_code, family, year::VARCHAR]) AS found
    FROM hits
    UNION ALL
    SELECT 'issue', unnest(codes) FROM hits
)
GROUP BY ALL
