-- Curated rows and distinct covered clock hours per station and day.
WITH r AS (SELECT * FROM pm10_readings WHERE timestamp IS NOT NULL),
cur AS (
    SELECT station_code, timestamp, pm10 FROM r
    QUALIFY row_number() OVER (PARTITION BY station_code, timestamp
                               ORDER BY loaded_at DESC, pm10 IS NOT NULL DESC, pm10 DESC, source_file DESC) = 1
)
SELECT station_code, timestamp::DATE AS day, count(*) AS readings,
       count(DISTINCT date_trunc('hour', timestamp)) FILTER (WHERE pm10 IS NOT NULL) AS hours,
       (count(DISTINCT date_trunc('hour', timestamp)) FILTER (WHERE pm10 IS NOT NULL)) / 24.0 AS coverage,
       count(DISTINCT date_trunc('hour', timestamp)) FILTER (WHERE pm10 IS NOT NULL) >= 18 AS meets_75
FROM cur GROUP BY ALL
