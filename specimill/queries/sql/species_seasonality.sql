-- uses: mapped_species
WITH dated AS (
    SELECT species_key, if(latitude >= 0, 'N', 'S') AS hemisphere, month,
        1 + (record_day - CASE
            WHEN latitude >= 0 THEN make_date(year, 1, 1)
            WHEN month >= 7 THEN make_date(year, 7, 1)
            ELSE make_date(year - 1, 7, 1)
        END)::INT AS day
    FROM mapped_species
    WHERE record_day IS NOT NULL AND NOT contains(issues, 'DATE_UNLIKELY')
)
SELECT species_key, hemisphere, count(*) AS records,
    list(day ORDER BY day)[(count(*) + 9) // 10] AS onset_day,
    list(day ORDER BY day)[(count(*) + 1) // 2] AS median_day,
    list(day ORDER BY day)[(9 * count(*) + 9) // 10] AS end_day,
    first(month ORDER BY in_month DESC, month) AS peak_month
FROM (SELECT *, count(*) OVER (PARTITION BY species_key, hemisphere, month) AS in_month FROM dated)
GROUP BY species_key, hemisphere
HAVING count(*) >= 5
