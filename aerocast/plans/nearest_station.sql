-- Nearest eligible station (>= 12 entries, located) per case with a located target.
WITH kept AS (
    SELECT * FROM case_documents
    QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY doc_file, case_pos) = 1
),
tg AS (SELECT case_id, target.latitude AS tlat, target.longitude AS tlon FROM kept
       WHERE target.latitude IS NOT NULL AND target.longitude IS NOT NULL),
st AS (
    SELECT case_id, unnest(stations) AS s, unnest(range(len(stations))) AS station_pos FROM kept
),
cand AS (
    SELECT st.case_id, station_pos, s.station_code AS station_code, coalesce(len(s.history), 0) AS entries,
           sqrt((s.latitude - tlat) * (s.latitude - tlat) + (s.longitude - tlon) * (s.longitude - tlon)) AS distance
    FROM st JOIN tg USING (case_id)
    WHERE coalesce(len(s.history), 0) >= 12 AND s.latitude IS NOT NULL AND s.longitude IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY st.case_id ORDER BY distance, entries DESC, station_pos) = 1
)
SELECT tg.case_id, cand.station_pos::INTEGER AS station_pos, cand.station_code, cand.distance, cand.entries::INTEGER AS entries
FROM tg LEFT JOIN cand USING (case_id)
