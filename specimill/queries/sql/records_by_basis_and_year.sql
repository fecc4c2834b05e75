-- uses: interpret_basic, interpret_temporal
SELECT basis_of_record, year(date_start)::INT AS start_year, count(*) AS records,
    count(*) FILTER (b.issues <> '' OR t.issues <> '') AS with_issues,
    sum(individual_count)::BIGINT AS individuals
FROM interpret_basic b JOIN interpret_temporal t USING (id)
GROUP BY ALL
