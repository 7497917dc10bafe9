-- Kept cases and stations of the flat export with history size and mean and the derived target.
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
    SELECT r.case_id, r.station_code, st_lon, st_lat, pm10 FROM r JOIN origin USING (case_id, station_code)
    WHERE ts IS NOT NULL AND pm10 IS NOT NULL AND st_lon IS NOT NULL AND st_lat IS NOT NULL
),
st AS (SELECT case_id, station_code, any_value(st_lon) AS longitude, any_value(st_lat) AS latitude,
              count(*) AS history_count, avg(pm10) AS history_mean FROM v GROUP BY ALL),
loc AS (SELECT * FROM st QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY station_code) = 1),
latest AS (SELECT case_id, max(ts) AS latest FROM r GROUP BY case_id)
SELECT st.*, strftime(latest + INTERVAL 24 HOUR, '%Y-%m-%dT%H:%M:%S') AS prediction_start_time,
       loc.longitude AS target_longitude, loc.latitude AS target_latitude
FROM st JOIN latest USING (case_id) JOIN loc USING (case_id)
