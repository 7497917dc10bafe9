-- Readings in each valid configuration's half-open range: count, distinct stations, first and last time.
WITH c AS (
    SELECT config_file, config_pos::INTEGER AS config_pos, target_station,
        coalesce(case_id, 'case_' || lpad((config_pos + 1)::VARCHAR, 4, '0')) AS resolved_id,
        CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(start_date, '%Y-%m-%d')
             WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(start_date, '%Y-%m-%dT%H:%M:%S') END AS start_ts,
        CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(end_date, '%Y-%m-%d')
             WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(end_date, '%Y-%m-%dT%H:%M:%S') END AS end_ts,
        CASE WHEN regexp_full_match(prediction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(prediction_date, '%Y-%m-%d')
             WHEN regexp_full_match(prediction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(prediction_date, '%Y-%m-%dT%H:%M:%S') END AS prediction_ts
    FROM case_configs
),
v AS (SELECT * FROM c WHERE start_ts IS NOT NULL AND end_ts IS NOT NULL AND prediction_ts IS NOT NULL AND start_ts < end_ts),
reg AS (SELECT station_code, latitude, longitude FROM station_registry
        QUALIFY row_number() OVER (PARTITION BY station_code ORDER BY registry_row) = 1)
SELECT v.config_file, v.config_pos, count(r.timestamp) AS readings, count(DISTINCT r.station_code) AS stations,
       min(r.timestamp) AS first_ts, max(r.timestamp) AS last_ts
FROM v LEFT JOIN pm10_readings r ON r.timestamp >= v.start_ts AND r.timestamp < v.end_ts
GROUP BY ALL
