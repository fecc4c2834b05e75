-- uses: identified_rows
SELECT id, column_name, sum(n)::BIGINT AS copies, count(*) AS distinct_values,
    first(value ORDER BY n DESC, value) AS commonest_value, max(n) AS commonest_rows
FROM (
    SELECT id, column_name, value, count(*) AS n
    FROM (SELECT coalesce(COLUMNS(* EXCLUDE (harvested_at))::VARCHAR, '') FROM identified_rows)
    UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE (id))))
    GROUP BY ALL
)
GROUP BY ALL
HAVING count(*) > 1
