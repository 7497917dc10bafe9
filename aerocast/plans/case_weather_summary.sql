-- Per case with weather: means of the parsed fields when more than three records, and the modal wind code.
WITH kept AS (
    SELECT * FROM case_documents
    QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY doc_file, case_pos) = 1
),
w AS (SELECT case_id, unnest(weather) AS w, unnest(range(len(weather))) AS weather_pos FROM kept),
p AS (
    SELECT case_id, weather_pos, w.tmp AS tmp, w.wnd AS wnd,
           w.tmp IS NOT NULL AND NOT coalesce(regexp_full_match(string_split(w.tmp, ',')[1], '\s*[+-]?[0-9]+\s*'), false) AS tmp_fails,
           string_split(w.wnd, ',') AS parts
    FROM w
),
q AS (
    SELECT *, NOT tmp_fails AND wnd IS NOT NULL AND len(parts) >= 5 AS wind_on,
           CASE WHEN regexp_full_match(parts[1], '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN trim(parts[1])::DOUBLE END AS d,
           CASE WHEN regexp_full_match(parts[4], '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN trim(parts[4])::DOUBLE END AS s
    FROM p
),
f AS (
    SELECT case_id,
           CASE WHEN tmp IS NOT NULL AND NOT tmp_fails THEN trim(string_split(tmp, ',')[1])::BIGINT / 10.0 ELSE 0.0 END AS temp_c,
           CASE WHEN wind_on AND d IS NOT NULL THEN d ELSE 0.0 END AS wind_dir_deg,
           CASE WHEN wind_on AND d IS NOT NULL THEN parts[3] ELSE 'X' END AS wind_var_code,
           CASE WHEN wind_on AND d IS NOT NULL AND s IS NOT NULL THEN s / 10.0 ELSE 0.0 END AS wind_speed_ms
    FROM q
),
modes AS (SELECT case_id, wind_var_code AS wind_var_mode FROM f WHERE wind_var_code IS NOT NULL GROUP BY case_id, wind_var_code
          QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY count(*) DESC, wind_var_code) = 1)
SELECT f.case_id, count(*) AS records,
       CASE WHEN count(*) > 3 THEN avg(temp_c) ELSE 0.0 END AS temp_c_mean,
       CASE WHEN count(*) > 3 THEN avg(wind_speed_ms) ELSE 0.0 END AS wind_speed_mean,
       CASE WHEN count(*) > 3 THEN avg(wind_dir_deg) ELSE 0.0 END AS wind_dir_mean,
       any_value(modes.wind_var_mode) AS wind_var_mode
FROM f LEFT JOIN modes USING (case_id) GROUP BY f.case_id
