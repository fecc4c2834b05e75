-- uses: interpret_measurements, kept_records
WITH factors (trait, known_unit, factor) AS (
    VALUES ('length', 'mm', 1), ('length', 'cm', 10), ('length', 'm', 1000),
        ('width', 'mm', 1), ('width', 'cm', 10), ('width', 'm', 1000),
        ('mass', 'g', 1), ('mass', 'kg', 1000), ('air temperature', '°C', 1)
), amounts AS (
    SELECT id, lower(type) AS kind,
        if(isfinite(value_num * factor), value_num * factor, NULL) AS amount
    FROM interpret_measurements LEFT JOIN factors ON trait = lower(type) AND known_unit = unit
    WHERE lower(type) IN (SELECT trait FROM factors)
)
SELECT id, dataset_key,
    median(amount) FILTER (kind = 'length') AS length_mm,
    median(amount) FILTER (kind = 'width') AS width_mm,
    median(amount) FILTER (kind = 'mass') AS mass_g,
    median(amount) FILTER (kind = 'air temperature') AS air_temperature_c,
    count(amount) AS accepted_items, count(*) - count(amount) AS rejected_items
FROM amounts JOIN kept_records USING (id)
GROUP BY id, dataset_key
