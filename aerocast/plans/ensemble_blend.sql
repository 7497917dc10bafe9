-- Blend of three fixed members (last value .1, 24-row mean .3, constant 25 .6) on the training table.
WITH r AS (
    SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
                   THEN try_strptime(date, '%Y-%m-%dT%H:%M:%S') END AS ts
    FROM feature_rows WHERE case_id IS NOT NULL
),
origin AS (
    SELECT case_id, station_code, longitude AS st_lon, latitude AS st_lat FROM r
    QUALIFY row_number() OVER (PARTITION BY case_id, station_code ORDER BY row_no) = 1
),
v AS (
    SELECT r.row_no, r.case_id, r.station_code, r.ts, r.pm10 FROM r JOIN origin USING (case_id, station_code)
    WHERE r.ts IS NOT NULL AND r.pm10 IS NOT NULL AND st_lon IS NOT NULL AND st_lat IS NOT NULL
),
first_st AS (SELECT case_id, min(station_code) AS station_code FROM v GROUP BY case_id),
s AS (SELECT v.* FROM v JOIN first_st USING (case_id, station_code)),
f AS (
    SELECT s.*, hour(ts) AS pm10_hour, lag(pm10, 1) OVER w AS lag1,
           CASE WHEN count(pm10) OVER w24 = 24 THEN avg(pm10) OVER w24 END AS rm24
    FROM s
    WINDOW w AS (PARTITION BY case_id ORDER BY ts, row_no),
           w24 AS (PARTITION BY case_id ORDER BY ts, row_no ROWS BETWEEN 23 PRECEDING AND CURRENT ROW)
),
wx AS (SELECT row_no AS wx_row_no, case_id, ts AS wx_ts, temp_c, wind_speed_ms, wind_dir_deg, rel_hum, pressure_hpa
       FROM r WHERE ts IS NOT NULL),
m AS (
    SELECT f.case_id, f.row_no, wx.temp_c, wx.wind_speed_ms, wx.wind_dir_deg, wx.rel_hum, wx.pressure_hpa
    FROM f JOIN wx ON wx.case_id = f.case_id AND wx.wx_ts BETWEEN f.ts - INTERVAL 2 HOUR AND f.ts + INTERVAL 2 HOUR
    QUALIFY row_number() OVER (PARTITION BY f.case_id, f.row_no ORDER BY abs(epoch(wx.wx_ts) - epoch(f.ts)), wx.wx_ts, wx.wx_row_no) = 1
),
j AS (
    SELECT f.*, m.temp_c, m.wind_speed_ms, m.wind_dir_deg, m.rel_hum, m.pressure_hpa,
           m.temp_c * f.pm10_hour AS tpi, m.wind_speed_ms * m.temp_c AS wti
    FROM f LEFT JOIN m USING (case_id, row_no)
),
tt AS (
    SELECT case_id, row_no, ts,
           coalesce(last_value(pm10 IGNORE NULLS) OVER up, first_value(pm10 IGNORE NULLS) OVER down, 0.0) AS pm10,
           pm10_hour::INTEGER AS pm10_hour,
           coalesce(last_value(lag1 IGNORE NULLS) OVER up, first_value(lag1 IGNORE NULLS) OVER down, 0.0) AS pm10_lag_1,
           coalesce(last_value(rm24 IGNORE NULLS) OVER up, first_value(rm24 IGNORE NULLS) OVER down, 0.0) AS pm10_rolling_mean_24,
           coalesce(last_value(temp_c IGNORE NULLS) OVER up, first_value(temp_c IGNORE NULLS) OVER down, 0.0) AS temp_c,
           coalesce(last_value(wind_speed_ms IGNORE NULLS) OVER up, first_value(wind_speed_ms IGNORE NULLS) OVER down, 0.0) AS wind_speed_ms,
           coalesce(last_value(wind_dir_deg IGNORE NULLS) OVER up, first_value(wind_dir_deg IGNORE NULLS) OVER down, 0.0) AS wind_dir_deg,
           coalesce(last_value(rel_hum IGNORE NULLS) OVER up, first_value(rel_hum IGNORE NULLS) OVER down, 0.0) AS rel_hum,
           coalesce(last_value(pressure_hpa IGNORE NULLS) OVER up, first_value(pressure_hpa IGNORE NULLS) OVER down, 0.0) AS pressure_hpa,
           coalesce(last_value(tpi IGNORE NULLS) OVER up, first_value(tpi IGNORE NULLS) OVER down, 0.0) AS temp_pm10hour_interaction,
           coalesce(last_value(wti IGNORE NULLS) OVER up, first_value(wti IGNORE NULLS) OVER down, 0.0) AS wind_temp_interaction
    FROM j
    WINDOW up AS (PARTITION BY case_id ORDER BY ts, row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           down AS (PARTITION BY case_id ORDER BY ts, row_no ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT case_id, row_no, (0.1 * pm10_lag_1 + 0.3 * pm10_rolling_mean_24 + 0.6 * 25.0) / 1.0 AS blend FROM tt
