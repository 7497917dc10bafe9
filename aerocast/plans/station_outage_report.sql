-- Every clock hour of a station from its first value to the network's latest, grouped into missing runs.
WITH r AS (
    SELECT station_code, date_trunc('hour', timestamp) AS h, pm10 FROM pm10_readings WHERE timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY station_code, timestamp
                               ORDER BY loaded_at DESC, pm10 IS NOT NULL DESC, pm10 DESC, source_file DESC) = 1
),
p AS (SELECT DISTINCT station_code, h FROM r WHERE pm10 IS NOT NULL),
every_hour AS (
    SELECT station_code, unnest(generate_series(min(h), (SELECT max(h) FROM p), INTERVAL 1 HOUR)) AS h FROM p GROUP BY station_code
),
missing AS (
    SELECT station_code, h, h - row_number() OVER (PARTITION BY station_code ORDER BY h) * INTERVAL 1 HOUR AS run
    FROM every_hour ANTI JOIN p USING (station_code, h)
)
SELECT station_code, min(h) AS outage_start,
       CASE WHEN max(h) < (SELECT max(h) FROM p) THEN max(h) + INTERVAL 1 HOUR END AS back_at, count(*) AS missing_hours
FROM missing GROUP BY station_code, run
