-- Latest parsable date of the case + 24 hours, located at the valid station with the smallest code.
WITH r AS (
    SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
                   THEN try_strptime(date, '%Y-%m-%dT%H:%M:%S') END AS ts
    FROM feature_rows WHERE case_id IS NOT NULL
),
origin AS (
    SELECT case_id, station_code, longitude AS st_lon, latitude AS st_lat FROM r
    QUALIFY row_number() OVER (PARTITION BY case_id, station_code ORDER BY row_no) = 1
),
valid AS (
    SELECT DISTINCT r.case_id, r.station_code, st_lon, st_lat FROM r JOIN origin USING (case_id, station_code)
    WHERE ts IS NOT NULL AND pm10 IS NOT NULL AND st_lon IS NOT NULL AND st_lat IS NOT NULL
),
loc AS (SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY station_code) = 1),
latest AS (SELECT case_id, max(ts) AS latest FROM r GROUP BY case_id)
SELECT latest.case_id, strftime(latest + INTERVAL 24 HOUR, '%Y-%m-%dT%H:%M:%S') AS prediction_start_time,
       loc.st_lon AS target_longitude, loc.st_lat AS target_latitude
FROM latest LEFT JOIN loc USING (case_id)
