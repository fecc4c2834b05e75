SELECT *, row_number() OVER (
    PARTITION BY id ORDER BY media_identifier, media_format, title, creator, license
) AS row_no
FROM (SELECT coreid AS id, coalesce(COLUMNS(* EXCLUDE (coreid, harvested_at)), '') FROM multimedia)
WHERE trim(id, E' \t\r\n') <> ''
