-- Raw history length per case station and the forecast (12) and training (24) readiness flags.
WITH kept AS (
    SELECT * FROM case_documents
    QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY doc_file, case_pos) = 1
),
st AS (
    SELECT case_id, unnest(stations) AS s, unnest(range(len(stations))) AS station_pos FROM kept
)
SELECT case_id, station_pos::INTEGER AS station_pos, s.station_code AS station_code,
       coalesce(len(s.history), 0)::INTEGER AS entries,
       coalesce(len(s.history), 0) >= 12 AS can_forecast, coalesce(len(s.history), 0) >= 24 AS can_train
FROM st
