-- Status per case of a baseline serving run, with run totals on every row.
WITH kept AS (
    SELECT * FROM case_documents
    QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY doc_file, case_pos) = 1
),
p AS (
    SELECT case_id, target.prediction_start_time AS s, target.longitude AS tlon, target.latitude AS tlat,
           CASE WHEN regexp_full_match(target.prediction_start_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(target.prediction_start_time, '%Y-%m-%dT%H:%M:%S') END AS ts
    FROM kept
),
err AS (
    SELECT *, CASE WHEN s IS NULL OR s = '' THEN 'missing_start_time' WHEN ts IS NULL THEN 'bad_start_time'
                   WHEN tlon IS NULL OR tlat IS NULL THEN 'missing_coordinate' END AS error FROM p
),
st AS (SELECT case_id, unnest(stations) AS s FROM kept),
el AS (SELECT DISTINCT case_id FROM st WHERE coalesce(len(s.history), 0) >= 12 AND s.latitude IS NOT NULL AND s.longitude IS NOT NULL),
r AS (
    SELECT err.case_id,
           CASE WHEN error IS NOT NULL THEN 'rejected' WHEN el.case_id IS NULL THEN 'default' ELSE 'forecast' END AS status,
           CASE WHEN error IS NOT NULL THEN error WHEN el.case_id IS NULL THEN 'no_eligible_station' END AS reason
    FROM err LEFT JOIN el USING (case_id)
)
SELECT *, count(*) OVER () AS total_cases, count(*) FILTER (WHERE status = 'forecast') OVER () AS forecast_cases,
       count(*) FILTER (WHERE status = 'rejected') OVER () AS skipped_cases
FROM r
