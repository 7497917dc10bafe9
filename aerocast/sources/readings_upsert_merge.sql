-- Current row per (station, time): latest load time, then larger value (NULL lowest); distinct versions.
WITH r AS (SELECT * FROM pm10_readings WHERE timestamp IS NOT NULL),
cur AS (
    SELECT station_code, timestamp, pm10, loaded_at, source_file FROM r
    QUALIFY row_number() OVER (PARTITION BY station_code, timestamp
                               ORDER BY loaded_at DESC, pm10 IS NOT NULL DESC, pm10 DESC, source_file DESC) = 1
),
v AS (SELECT station_code, timestamp, count(*) AS versions
      FROM (SELECT DISTINCT station_code, timestamp, loaded_at, pm10, source_file FROM r) GROUP BY ALL)
SELECT cur.*, v.versions FROM cur JOIN v USING (station_code, timestamp)
