-- Valid rows (strict time, value present) of stations whose first row has both coordinates.
WITH r AS (
    SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
                   THEN try_strptime(date, '%Y-%m-%dT%H:%M:%S') END AS ts
    FROM feature_rows WHERE case_id IS NOT NULL
),
origin AS (
    SELECT case_id, station_code, longitude AS st_lon, latitude AS st_lat FROM r
    QUALIFY row_number() OVER (PARTITION BY case_id, station_code ORDER BY row_no) = 1
)
SELECT row_no, r.case_id, r.station_code, ts, pm10, st_lon AS longitude, st_lat AS latitude
FROM r JOIN origin USING (case_id, station_code)
WHERE ts IS NOT NULL AND pm10 IS NOT NULL AND st_lon IS NOT NULL AND st_lat IS NOT NULL
