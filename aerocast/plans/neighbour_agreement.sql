-- Every pair of located stations with their shared clock hours; the nearest with at least 24 of them.
WITH r AS (
    SELECT station_code, date_trunc('hour', timestamp) AS h, pm10 FROM pm10_readings WHERE timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY station_code, timestamp
                               ORDER BY loaded_at DESC, pm10 IS NOT NULL DESC, pm10 DESC, source_file DESC) = 1
),
placed AS (
    SELECT station_code, latitude, longitude FROM (
        SELECT * FROM station_registry QUALIFY row_number() OVER (PARTITION BY station_code ORDER BY registry_row) = 1
    ) WHERE latitude IS NOT NULL AND longitude IS NOT NULL
),
hourly AS (
    SELECT station_code, latitude, longitude, h, avg(pm10) AS v FROM r JOIN placed USING (station_code)
    WHERE pm10 IS NOT NULL GROUP BY ALL
),
pairs AS (
    SELECT a.station_code, b.station_code AS neighbour_code,
           sqrt((a.latitude - b.latitude) * (a.latitude - b.latitude) + (a.longitude - b.longitude) * (a.longitude - b.longitude)) AS distance,
           count(*) AS shared_hours, round(median(a.v - b.v), 6) AS median_difference, round(median(abs(a.v - b.v)), 6) AS median_gap
    FROM hourly a JOIN hourly b ON a.h = b.h AND a.station_code <> b.station_code
    GROUP BY ALL HAVING count(*) >= 24
)
SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY station_code ORDER BY distance, neighbour_code) = 1
