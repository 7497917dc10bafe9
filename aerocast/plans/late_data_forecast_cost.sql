-- Each scored midnight's forecast twice: from what had arrived by then, and from the final readings.
WITH r AS (SELECT * FROM pm10_readings WHERE timestamp IS NOT NULL),
cur AS (
    SELECT station_code, timestamp, pm10, timestamp::DATE AS day FROM r
    QUALIFY row_number() OVER (PARTITION BY station_code, timestamp
                               ORDER BY loaded_at DESC, pm10 IS NOT NULL DESC, pm10 DESC, source_file DESC) = 1
),
final_values AS (SELECT * FROM cur WHERE pm10 IS NOT NULL),
days AS (SELECT DISTINCT station_code, day FROM final_values),
final_last AS (
    SELECT d.station_code, d.day, v.pm10 FROM days d JOIN final_values v ON v.station_code = d.station_code AND v.timestamp < d.day
    QUALIFY row_number() OVER (PARTITION BY d.station_code, d.day ORDER BY v.timestamp DESC) <= 24
),
final_forecast AS (SELECT station_code, day, avg(pm10) AS f FROM final_last GROUP BY ALL HAVING count(*) >= 12),
arrived AS (
    SELECT d.station_code, d.day, r.timestamp, r.pm10 FROM final_forecast d
    JOIN r ON r.station_code = d.station_code AND r.timestamp < d.day AND r.loaded_at <= d.day
    QUALIFY row_number() OVER (PARTITION BY d.station_code, d.day, r.timestamp
                               ORDER BY r.loaded_at DESC, r.pm10 IS NOT NULL DESC, r.pm10 DESC, r.source_file DESC) = 1
),
known_last AS (
    SELECT * FROM arrived WHERE pm10 IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY station_code, day ORDER BY timestamp DESC) <= 24
),
known_forecast AS (SELECT station_code, day, avg(pm10) AS k FROM known_last GROUP BY ALL HAVING count(*) >= 12),
scored AS (
    SELECT v.station_code, v.day, v.pm10, f, coalesce(k, 25.0) AS k
    FROM final_values v JOIN final_forecast USING (station_code, day) LEFT JOIN known_forecast USING (station_code, day)
)
SELECT station_code, count(DISTINCT day) AS days, count(*) AS points,
       count(DISTINCT day) FILTER (WHERE abs(k - f) > 0.000001) AS changed_days,
       avg(abs(pm10 - k)) AS mae_known, avg(abs(pm10 - f)) AS mae_final
FROM scored GROUP BY ALL
