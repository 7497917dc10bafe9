-- One row per built case and registered station with readings in range and the case's weather count.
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
        QUALIFY row_number() OVER (PARTITION BY station_code ORDER BY registry_row) = 1),
per AS (SELECT v.config_file, v.config_pos, r.station_code, count(*) AS history_count
        FROM v JOIN pm10_readings r ON r.timestamp >= v.start_ts AND r.timestamp < v.end_ts GROUP BY ALL),
st AS (SELECT per.*, reg.latitude, reg.longitude FROM per JOIN reg USING (station_code)),
kept AS (SELECT v.* FROM v JOIN st ON st.config_file = v.config_file AND st.config_pos = v.config_pos AND st.station_code = v.target_station),
wx AS (SELECT CASE WHEN regexp_full_match(DATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}')
                   THEN try_strptime(replace(DATE, ' ', 'T'), '%Y-%m-%dT%H:%M:%S') END AS wts FROM weather_reports),
wc AS (SELECT kept.config_file, kept.config_pos, count(wx.wts) AS weather_count
       FROM kept LEFT JOIN wx ON wx.wts >= kept.start_ts AND wx.wts < kept.end_ts GROUP BY ALL)
SELECT kept.config_file, kept.config_pos, kept.resolved_id AS case_id, st.station_code, st.latitude, st.longitude,
       st.history_count, wc.weather_count, strftime(kept.prediction_ts, '%Y-%m-%dT%H:%M:%S') AS prediction_start_time
FROM kept JOIN st USING (config_file, config_pos) JOIN wc USING (config_file, config_pos)
