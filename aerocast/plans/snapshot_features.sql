-- Serving snapshot per eligible station and forecast hour; degraded statistics when any history time is unparsable.
WITH kept AS (
    SELECT * FROM case_documents
    QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY doc_file, case_pos) = 1
),
valid AS (
    SELECT case_id, try_strptime(target.prediction_start_time, '%Y-%m-%dT%H:%M:%S') AS start_ts FROM kept
    WHERE regexp_full_match(target.prediction_start_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
      AND try_strptime(target.prediction_start_time, '%Y-%m-%dT%H:%M:%S') IS NOT NULL
      AND target.longitude IS NOT NULL AND target.latitude IS NOT NULL
),
st AS (SELECT case_id, unnest(stations) AS s, unnest(range(len(stations))) AS station_pos FROM kept),
ent AS (SELECT case_id, station_pos, unnest(s.history) AS h, unnest(range(len(s.history))) AS reading_pos, len(s.history) AS n FROM st),
rows AS (
    SELECT case_id, station_pos, reading_pos, n, h.pm10 AS pm10,
           CASE WHEN regexp_full_match(h.timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(replace(h.timestamp, ' ', 'T'), '%Y-%m-%dT%H:%M:%S') END AS ts
    FROM ent
),
flags AS (
    SELECT case_id, station_pos, any_value(n) AS entries, bool_or(ts IS NULL) AS degraded,
           avg(pm10) FILTER (WHERE reading_pos >= n - 24) AS tail_mean
    FROM rows GROUP BY ALL
),
d AS (
    SELECT * FROM rows WHERE ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY case_id, station_pos, ts ORDER BY reading_pos) = 1
),
nn AS (SELECT *, row_number() OVER (PARTITION BY case_id, station_pos ORDER BY ts DESC) AS rn FROM d),
stats AS (
    SELECT case_id, station_pos,
           avg(pm10) FILTER (WHERE rn <= 24) AS mean_24h, max(pm10) FILTER (WHERE rn <= 24) AS max_24h,
           min(pm10) FILTER (WHERE rn <= 24) AS min_24h,
           CASE WHEN count(pm10) FILTER (WHERE rn <= 24) = 1 THEN 0.0 ELSE stddev_samp(pm10) FILTER (WHERE rn <= 24) END AS std_24h,
           avg(pm10) FILTER (WHERE rn <= 168) AS mean_7d, count(*) AS data_points,
           CASE WHEN count(pm10) FILTER (WHERE rn <= 24) >= 2
                THEN coalesce(regr_slope(pm10, -rn) FILTER (WHERE rn <= 24), 0.0) ELSE 0.0 END AS trend
    FROM nn GROUP BY ALL
),
w AS (SELECT case_id, unnest(weather) AS w FROM kept),
p AS (
    SELECT case_id, w.tmp AS tmp, w.wnd AS wnd,
           w.tmp IS NOT NULL AND NOT coalesce(regexp_full_match(string_split(w.tmp, ',')[1], '\s*[+-]?[0-9]+\s*'), false) AS tmp_fails,
           string_split(w.wnd, ',') AS parts
    FROM w
),
q AS (
    SELECT *, NOT tmp_fails AND wnd IS NOT NULL AND len(parts) >= 5 AS wind_on,
           CASE WHEN regexp_full_match(parts[1], '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN trim(parts[1])::DOUBLE END AS d,
           CASE WHEN regexp_full_match(parts[4], '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN trim(parts[4])::DOUBLE END AS sp
    FROM p
),
f AS (
    SELECT case_id,
           CASE WHEN tmp IS NOT NULL AND NOT tmp_fails THEN trim(string_split(tmp, ',')[1])::BIGINT / 10.0 ELSE 0.0 END AS temp_c,
           CASE WHEN wind_on AND d IS NOT NULL THEN d ELSE 0.0 END AS wind_dir_deg,
           CASE WHEN wind_on AND d IS NOT NULL THEN parts[3] ELSE 'X' END AS wind_var_code,
           CASE WHEN wind_on AND d IS NOT NULL AND sp IS NOT NULL THEN sp / 10.0 ELSE 0.0 END AS wind_speed_ms
    FROM q
),
modes AS (SELECT case_id, wind_var_code AS wind_var_mode FROM f WHERE wind_var_code IS NOT NULL GROUP BY case_id, wind_var_code
          QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY count(*) DESC, wind_var_code) = 1),
wx AS (
    SELECT f.case_id, CASE WHEN count(*) > 3 THEN avg(temp_c) ELSE 0.0 END AS temp_c_mean,
           CASE WHEN count(*) > 3 THEN avg(wind_speed_ms) ELSE 0.0 END AS wind_speed_mean,
           CASE WHEN count(*) > 3 THEN avg(wind_dir_deg) ELSE 0.0 END AS wind_dir_mean,
           any_value(modes.wind_var_mode) AS wind_var_mode
    FROM f LEFT JOIN modes USING (case_id) GROUP BY f.case_id
),
x AS (
    SELECT flags.*, stats.* EXCLUDE (case_id, station_pos), valid.start_ts, wx.* EXCLUDE (case_id), step,
           valid.start_ts + step * INTERVAL 1 HOUR AS t
    FROM flags JOIN valid USING (case_id) LEFT JOIN stats USING (case_id, station_pos) LEFT JOIN wx USING (case_id)
    CROSS JOIN range(24) AS r(step)
    WHERE flags.entries >= 12
)
SELECT case_id, station_pos::INTEGER AS station_pos, step::INTEGER AS step,
       CASE WHEN degraded THEN tail_mean ELSE mean_24h END AS pm10_mean_24h,
       CASE WHEN degraded THEN 0.0 ELSE max_24h END AS pm10_max_24h,
       CASE WHEN degraded THEN 0.0 ELSE min_24h END AS pm10_min_24h,
       CASE WHEN degraded THEN 0.0 ELSE std_24h END AS pm10_std_24h,
       CASE WHEN degraded THEN 0.0 ELSE mean_7d END AS pm10_mean_7d,
       CASE WHEN degraded THEN entries ELSE data_points END::BIGINT AS data_points,
       0 AS has_weather, 0 AS weather_records,
       CASE WHEN degraded THEN 0.0 ELSE trend END AS pm10_trend,
       CASE WHEN degraded THEN 0 ELSE hour(t) END::INTEGER AS hour,
       CASE WHEN degraded THEN 0 ELSE isodow(t) - 1 END::INTEGER AS day_of_week,
       CASE WHEN degraded THEN 0 ELSE month(t) END::INTEGER AS month,
       CASE WHEN degraded THEN 0 ELSE (isodow(t) - 1 >= 5)::INTEGER END::INTEGER AS is_weekend,
       CASE WHEN NOT degraded THEN temp_c_mean END AS temp_c_mean,
       CASE WHEN NOT degraded THEN wind_speed_mean END AS wind_speed_mean,
       CASE WHEN NOT degraded THEN wind_dir_mean END AS wind_dir_mean,
       CASE WHEN NOT degraded THEN wind_var_mode END AS wind_var_mode
FROM x
