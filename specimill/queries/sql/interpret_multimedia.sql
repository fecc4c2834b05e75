-- uses: kept_records, media_rows
WITH written AS (
    SELECT * FROM media_rows
    UNION ALL BY NAME
    SELECT id, piece AS media_identifier
    FROM (SELECT id, unnest(string_split(associated_media, '|')) AS piece FROM kept_records)
    WHERE trim(piece, E' \t\r\n') <> ''
), candidates AS (
    SELECT *,
        regexp_extract(media_identifier, '^([A-Za-z]+)://([^/?#]*)([^?#]*)',
            ['scheme', 'authority', 'path']) AS url,
        coalesce(lower(url['scheme']) IN ('http', 'https', 'ftp')
            AND split_part(split_part(url['authority'], '@', -1), ':', 1) <> ''
            AND NOT regexp_matches(media_identifier, '[ \t\r\n]'), false) AS valid
    FROM (SELECT id, row_no, nullif(trim(COLUMNS(* EXCLUDE (id, row_no)), E' \t\r\n'), '')
        FROM written)
), items AS (
    SELECT *, dense_rank() OVER (PARTITION BY id ORDER BY media_identifier) AS item_no,
        coalesce(lower(media_format), CASE lower(split_part(url['path'], '.', -1))
            WHEN 'jpg' THEN 'image/jpeg' WHEN 'jpeg' THEN 'image/jpeg' WHEN 'png' THEN 'image/png'
            WHEN 'gif' THEN 'image/gif' WHEN 'tif' THEN 'image/tiff' WHEN 'mp3' THEN 'audio/mpeg'
            WHEN 'wav' THEN 'audio/wav' WHEN 'mp4' THEN 'video/mp4'
        END) AS format
    FROM candidates
    WHERE valid
    QUALIFY row_number() OVER (PARTITION BY id, media_identifier ORDER BY row_no NULLS LAST) = 1
)
SELECT id, coalesce(item_no, 0)::INT AS item_no, media_identifier AS identifier,
    CASE WHEN format LIKE 'image/%' THEN 'IMAGE' WHEN format LIKE 'audio/%' THEN 'SOUND'
        WHEN format LIKE 'video/%' THEN 'VIDEO' END AS type,
    format, title, creator, license,
    if(id IN (SELECT id FROM candidates WHERE NOT valid), 'MEDIA_URL_INVALID', '') AS issues
FROM kept_records LEFT JOIN items USING (id)
