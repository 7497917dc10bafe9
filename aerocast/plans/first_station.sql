-- Lowest-position station with a non-empty history per case.
WITH kept AS (
    SELECT * FROM case_documents
    QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY doc_file, case_pos) = 1
),
st AS (
    SELECT case_id, unnest(stations) AS s, unnest(range(len(stations))) AS station_pos FROM kept
)
SELECT case_id, station_pos::INTEGER AS station_pos, s.station_code AS station_code, len(s.history)::INTEGER AS entries
FROM st WHERE len(s.history) > 0
QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY station_pos) = 1
