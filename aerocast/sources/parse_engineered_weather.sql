-- The thirteen research weather fields of rows whose date parses strictly.
SELECT row_no, ts, temp_c, wind_speed_ms, wind_dir_deg, rel_hum, pressure_hpa, month, year, week, hour, doy,
       is_winter_month, is_rush_hour, sma_3
FROM (SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
                     THEN try_strptime(date, '%Y-%m-%dT%H:%M:%S') END AS ts
      FROM feature_rows WHERE case_id IS NOT NULL)
WHERE ts IS NOT NULL
