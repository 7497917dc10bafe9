-- Decoded report fields: signed temperatures, Magnus humidity, wind, pressure, visibility, sky groups, remarks.
WITH r AS (
    SELECT *, CASE WHEN regexp_full_match(DATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}')
                   THEN try_strptime(replace(DATE, ' ', 'T'), '%Y-%m-%dT%H:%M:%S') END AS wdate,
           string_split(WND, ',') AS wp, string_split(SLP, ',') AS sp, string_split(VIS, ',') AS vp, string_split(TMP, ',') AS tp
    FROM weather_reports
),
t AS (
    SELECT *,
        CASE WHEN regexp_matches(TMP, '^[+-]?[0-9]{4,5}') THEN
            (CASE WHEN starts_with(TMP, '-') THEN -1 ELSE 1 END) * regexp_extract(TMP, '^[+-]?([0-9]{4,5})', 1)::DOUBLE / 10 END AS tmp_c,
        CASE WHEN regexp_matches(DEW, '^[+-]?[0-9]{4,5}') THEN
            (CASE WHEN starts_with(DEW, '-') THEN -1 ELSE 1 END) * regexp_extract(DEW, '^[+-]?([0-9]{4,5})', 1)::DOUBLE / 10 END AS dew_c,
        CASE WHEN regexp_matches(MA1, '^[+-]?[0-9]{4,5}') THEN
            (CASE WHEN starts_with(MA1, '-') THEN -1 ELSE 1 END) * regexp_extract(MA1, '^[+-]?([0-9]{4,5})', 1)::DOUBLE / 10 END AS max_surf_temp_c
    FROM r WHERE wdate IS NOT NULL
)
SELECT wx_station, wdate AS date, tmp_c,
       CASE WHEN regexp_full_match(tp[2], '[+-]?[0-9]+') THEN tp[2]::INTEGER END AS tmp_qc,
       dew_c,
       round(100 * (6.1094 * exp(17.625 * dew_c / (dew_c + 243.04))) / (6.1094 * exp(17.625 * tmp_c / (tmp_c + 243.04))), 1) AS rel_hum,
       CASE WHEN len(wp) >= 5 AND regexp_full_match(wp[1], '[0-9]+') THEN wp[1]::DOUBLE END AS wnd_dir_deg,
       CASE WHEN len(wp) >= 5 AND regexp_full_match(wp[4], '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN trim(wp[4])::DOUBLE / 10 END AS wnd_speed_ms,
       CASE WHEN len(wp) >= 5 AND regexp_full_match(wp[2], '[+-]?[0-9]+') THEN wp[2]::INTEGER END AS wind_qc_dir,
       CASE WHEN len(wp) >= 5 THEN wp[3] END AS wind_var_code,
       CASE WHEN len(wp) >= 5 AND regexp_full_match(wp[5], '[+-]?[0-9]+') THEN wp[5]::INTEGER END AS wind_qc_spd,
       CASE WHEN sp[1] <> '99999' AND regexp_full_match(sp[1], '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN trim(sp[1])::DOUBLE / 10 END AS pressure_hpa,
       CASE WHEN sp[1] <> '99999' AND regexp_full_match(sp[2], '[+-]?[0-9]+') THEN sp[2]::INTEGER END AS slp_qc,
       CASE WHEN regexp_matches(VIS, '^[0-9]+') THEN regexp_extract(VIS, '^([0-9]+)', 1)::INTEGER END AS vis_m,
       CASE WHEN regexp_full_match(vp[2], '[+-]?[0-9]+') THEN vp[2]::INTEGER END AS vis_qc,
       CASE WHEN regexp_full_match(vp[3], '[+-]?[0-9]+') THEN vp[3]::INTEGER END AS vis_variability,
       CASE WHEN regexp_extract(GA1, '^([0-9]+)', 1) NOT IN ('', '999') THEN regexp_extract(GA1, '^([0-9]+)', 1)::INTEGER END AS wx_past_3h_1,
       CASE WHEN regexp_extract(GA2, '^([0-9]+)', 1) NOT IN ('', '999') THEN regexp_extract(GA2, '^([0-9]+)', 1)::INTEGER END AS wx_past_3h_2,
       CASE WHEN regexp_extract(GA3, '^([0-9]+)', 1) NOT IN ('', '999') THEN regexp_extract(GA3, '^([0-9]+)', 1)::INTEGER END AS wx_past_3h_3,
       CASE WHEN regexp_extract(GE1, '^([0-9]+)', 1) NOT IN ('', '999') THEN regexp_extract(GE1, '^([0-9]+)', 1)::INTEGER END AS sunshine_min,
       CASE WHEN regexp_extract(GF1, '^([0-9]+)', 1) NOT IN ('', '999') THEN regexp_extract(GF1, '^([0-9]+)', 1)::INTEGER END AS cloud_tot_oktas,
       max_surf_temp_c,
       regexp_replace(REM, '^\s+|\s+$', '', 'g') AS remarks,
       month(wdate)::INTEGER AS month, dayofyear(wdate)::INTEGER AS doy, hour(wdate)::INTEGER AS hour
FROM t
