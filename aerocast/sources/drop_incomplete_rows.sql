-- Rows and complete rows (value, date and all 22 engineered fields present) per case.
SELECT case_id, count(*) AS rows,
       count(*) FILTER (WHERE pm10 IS NOT NULL AND date IS NOT NULL AND temp_c IS NOT NULL AND wind_speed_ms IS NOT NULL
           AND wind_dir_deg IS NOT NULL AND rel_hum IS NOT NULL AND pressure_hpa IS NOT NULL AND month IS NOT NULL
           AND year IS NOT NULL AND week IS NOT NULL AND hour IS NOT NULL AND doy IS NOT NULL AND is_winter_month IS NOT NULL
           AND is_rush_hour IS NOT NULL AND sma_3 IS NOT NULL AND tmp_qc IS NOT NULL AND dew_c IS NOT NULL
           AND wind_var_code IS NOT NULL AND slp_qc IS NOT NULL AND vis_m IS NOT NULL AND vis_qc IS NOT NULL
           AND wx_past_3h_1 IS NOT NULL AND max_surf_temp_c IS NOT NULL AND pm10_lag_1 IS NOT NULL) AS complete_rows,
       complete_rows > 0 AS usable
FROM feature_rows WHERE case_id IS NOT NULL GROUP BY case_id
