SELECT coreid, media_identifier, m.harvested_at AS media_harvested_at, dataset_key,
    o.harvested_at AS core_harvested_at
FROM multimedia m
LEFT JOIN occurrences o ON id = coreid
    AND o.harvested_at BETWEEN m.harvested_at - INTERVAL 1 HOUR AND m.harvested_at + INTERVAL 1 HOUR
WHERE trim(coreid, E' \t\r\n') <> ''
