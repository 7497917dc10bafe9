-- First target problem per kept case copy and the parsed start time.
WITH kept AS (
    SELECT * FROM case_documents
    QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY doc_file, case_pos) = 1
),
p AS (
    SELECT case_id, target.prediction_start_time AS s, target.longitude AS lon, target.latitude AS lat,
           CASE WHEN regexp_full_match(target.prediction_start_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(target.prediction_start_time, '%Y-%m-%dT%H:%M:%S') END AS ts
    FROM kept
)
SELECT case_id,
       CASE WHEN s IS NULL OR s = '' THEN 'missing_start_time'
            WHEN ts IS NULL THEN 'bad_start_time'
            WHEN lon IS NULL OR lat IS NULL THEN 'missing_coordinate' END AS error,
       CASE WHEN s IS NOT NULL AND s <> '' AND ts IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL THEN ts END AS start_ts
FROM p
