-- Missing engineered weather replaced by the fixed defaults.
SELECT row_no, coalesce(rel_hum, 50) AS rel_hum, coalesce(pressure_hpa, 1013.25) AS pressure_hpa,
       coalesce(temp_c, 15) AS temp_c, coalesce(wind_speed_ms, 5) AS wind_speed_ms, coalesce(wind_dir_deg, 180) AS wind_dir_deg
FROM feature_rows
