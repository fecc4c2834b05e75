-- uses: interpret_measurements, record_species
WITH items AS (
    SELECT id, item_no, species_key, lower(type) AS type, unit, value_num
    FROM interpret_measurements JOIN record_species USING (id)
    WHERE value_num IS NOT NULL AND unit IS NOT NULL
), centred AS (
    SELECT *, median(value_num) OVER alike AS median FROM items
    WINDOW alike AS (PARTITION BY species_key, type, unit)
    QUALIFY count(*) OVER alike >= 8
), spread AS (
    SELECT *, median(abs(value_num - median)) OVER (PARTITION BY species_key, type, unit) AS mad
    FROM centred
)
SELECT *, 0.6745 * (value_num - median) / mad AS score FROM spread
WHERE mad > 0 AND abs(score) > 3.5
