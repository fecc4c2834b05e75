-- uses: interpreted_occurrences, record_collectors
WITH by_day AS (
    SELECT collector, record_day, count(*) AS n, list(country_code) AS codes,
        radians(arg_min(latitude, id)) AS lat, radians(arg_min(longitude, id)) AS lon
    FROM interpreted_occurrences JOIN record_collectors USING (id)
    WHERE mappable AND record_day IS NOT NULL
    GROUP BY ALL
), steps AS (
    SELECT *, record_day - lag(record_day) OVER w AS gap, 2 * 6371 * asin(least(1, sqrt(
        sin((lat - lag(lat) OVER w) / 2) ** 2 + cos(lat) * cos(lag(lat) OVER w)
            * sin((lon - lag(lon) OVER w) / 2) ** 2
    ))) AS km
    FROM by_day
    WINDOW w AS (PARTITION BY collector ORDER BY record_day)
)
SELECT collector, min(record_day) AS first_day, max(record_day) AS last_day, count(*)::INT AS days,
    sum(n)::BIGINT AS records, len(list_distinct(flatten(list(codes))))::INT AS countries,
    max(km / gap) FILTER (gap <= 3) AS max_km_per_day
FROM (SELECT *, count(*) FILTER (gap > 3) OVER (PARTITION BY collector ORDER BY record_day) AS trip
    FROM steps)
GROUP BY collector, trip
