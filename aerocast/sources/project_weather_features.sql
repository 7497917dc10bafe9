-- Engineered weather record per row with a date and at least one present field.
WITH p AS (
    SELECT row_no, case_id, date, wind_var_code,
           ((temp_c IS NOT NULL)::INT + (wind_speed_ms IS NOT NULL)::INT + (wind_dir_deg IS NOT NULL)::INT
            + (rel_hum IS NOT NULL)::INT + (pressure_hpa IS NOT NULL)::INT + (month IS NOT NULL)::INT
            + (year IS NOT NULL)::INT + (week IS NOT NULL)::INT + (hour IS NOT NULL)::INT + (doy IS NOT NULL)::INT
            + (is_winter_month IS NOT NULL)::INT + (is_rush_hour IS NOT NULL)::INT + (sma_3 IS NOT NULL)::INT
            + (tmp_qc IS NOT NULL)::INT + (dew_c IS NOT NULL)::INT + (wind_var_code IS NOT NULL)::INT
            + (slp_qc IS NOT NULL)::INT + (vis_m IS NOT NULL)::INT + (vis_qc IS NOT NULL)::INT
            + (wx_past_3h_1 IS NOT NULL)::INT + (max_surf_temp_c IS NOT NULL)::INT + (pm10_lag_1 IS NOT NULL)::INT)::INTEGER AS present
    FROM feature_rows WHERE case_id IS NOT NULL AND date IS NOT NULL
)
SELECT row_no, case_id, date, present, wind_var_code FROM p WHERE present >= 1
