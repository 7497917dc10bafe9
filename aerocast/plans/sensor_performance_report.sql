-- Readings by the sensor that was mounted at the time: counts, covered hours and median of plausible values.
WITH r AS (
    SELECT station_code, timestamp, pm10 FROM pm10_readings WHERE timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY station_code, timestamp
                               ORDER BY loaded_at DESC, pm10 IS NOT NULL DESC, pm10 DESC, source_file DESC) = 1
),
taken AS (
    SELECT s.sensor_id, r.timestamp, r.pm10, date_trunc('hour', r.timestamp) AS h
    FROM r JOIN station_sensors s ON s.station_code = r.station_code
        AND (s.installed_at IS NULL OR s.installed_at <= r.timestamp) AND (s.removed_at IS NULL OR r.timestamp < s.removed_at)
    QUALIFY row_number() OVER (PARTITION BY r.station_code, r.timestamp ORDER BY s.installed_at DESC NULLS LAST, s.sensor_id DESC) = 1
)
SELECT s.sensor_id, s.station_code, s.sensor_type, count(t.timestamp) AS readings,
       count(*) FILTER (WHERE t.timestamp IS NOT NULL AND t.pm10 IS NULL) AS missing_values,
       count(*) FILTER (WHERE t.pm10 < 0) AS negative_values,
       count(DISTINCT t.h) FILTER (WHERE t.pm10 >= 0) AS reported_hours,
       count(DISTINCT t.h) FILTER (WHERE t.pm10 >= 0) / (date_diff('hour', min(t.h), max(t.h)) + 1) AS coverage,
       quantile_cont(t.pm10, 0.5) FILTER (WHERE t.pm10 >= 0) AS median_pm10
FROM station_sensors s LEFT JOIN taken t USING (sensor_id) GROUP BY ALL
