-- Rows per delivery file and first failing check; of k identical passing rows, k-1 are repeats.
WITH codes AS (SELECT DISTINCT station_code FROM station_registry),
t AS (
    SELECT r.*, row_number() OVER (PARTITION BY r.station_code, r.timestamp, r.pm10, r.source_file, r.row_no, r.loaded_at) AS copy,
           c.station_code IS NOT NULL AS registered
    FROM pm10_readings r LEFT JOIN codes c ON c.station_code = r.station_code
)
SELECT source_file,
       CASE WHEN timestamp IS NULL THEN 'null_timestamp' WHEN pm10 IS NULL THEN 'null_value'
            WHEN pm10 < 0 THEN 'negative_value' WHEN NOT registered THEN 'unregistered_station'
            WHEN copy > 1 THEN 'repeated_row' ELSE 'ok' END AS reason,
       count(*) AS rows
FROM t GROUP BY ALL
