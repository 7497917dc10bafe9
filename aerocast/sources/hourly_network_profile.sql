-- Mean current value per station, season (1 = Dec-Feb) and hour of day.
WITH r AS (SELECT * FROM pm10_readings WHERE timestamp IS NOT NULL),
cur AS (
    SELECT station_code, timestamp, pm10 FROM r
    QUALIFY row_number() OVER (PARTITION BY station_code, timestamp
                               ORDER BY loaded_at DESC, pm10 IS NOT NULL DESC, pm10 DESC, source_file DESC) = 1
)
SELECT station_code, ((month(timestamp) % 12 + 3) // 3)::INTEGER AS season, hour(timestamp)::INTEGER AS hour,
       count(*) AS readings, avg(pm10) AS mean_pm10
FROM cur WHERE pm10 IS NOT NULL GROUP BY ALL
