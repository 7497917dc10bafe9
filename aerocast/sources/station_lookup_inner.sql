-- Registered reading stations with first-listed coordinates and all their reading rows counted.
WITH r AS (SELECT station_code, latitude, longitude FROM station_registry
           QUALIFY row_number() OVER (PARTITION BY station_code ORDER BY registry_row) = 1)
SELECT p.station_code, r.latitude, r.longitude, count(*) AS readings
FROM pm10_readings p JOIN r USING (station_code) GROUP BY ALL
