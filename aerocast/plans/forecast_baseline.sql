-- Baseline day-ahead forecast per case: nearest eligible station's exact mean of its last 24
-- history entries in array order (rounded half away from zero), else 25.0; 24 hourly steps.
-- The decimal sum is exact but division yields a double, so a tiny offset restores exact ties.
WITH kept AS (
    SELECT * FROM case_documents
    QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY doc_file, case_pos) = 1
),
valid AS (
    SELECT case_id, target.latitude AS tlat, target.longitude AS tlon,
           CASE WHEN regexp_full_match(target.prediction_start_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(target.prediction_start_time, '%Y-%m-%dT%H:%M:%S') END AS start_ts
    FROM kept
),
ok AS (
    SELECT * FROM valid WHERE start_ts IS NOT NULL AND tlat IS NOT NULL AND tlon IS NOT NULL
),
st AS (
    SELECT case_id, station_pos - 1 AS station_pos, s.station_code AS station_code,
           s.latitude AS lat, s.longitude AS lon, coalesce(len(s.history), 0) AS entries, s.history AS history
    FROM (SELECT case_id, unnest(stations) AS s, generate_subscripts(stations, 1) AS station_pos FROM kept)
),
ent AS (
    SELECT case_id, station_pos, h.pm10 AS pm10, reading_pos, n
    FROM (SELECT case_id, station_pos, unnest(history) AS h, generate_subscripts(history, 1) AS reading_pos,
                 len(history) AS n FROM st)
),
base AS (
    SELECT case_id, station_pos,
           round(sum(pm10::DECIMAL(38, 15)) / count(pm10) + 1e-9 * sign(sum(pm10)), 1)::DOUBLE AS mean24
    FROM ent WHERE reading_pos > n - 24 AND pm10 IS NOT NULL
    GROUP BY ALL
),
chosen AS (
    SELECT st.case_id, st.station_pos, st.station_code
    FROM st JOIN ok USING (case_id)
    WHERE st.entries >= 12 AND st.lat IS NOT NULL AND st.lon IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY st.case_id
        ORDER BY sqrt((st.lat - ok.tlat) * (st.lat - ok.tlat) + (st.lon - ok.tlon) * (st.lon - ok.tlon)),
                 st.entries DESC, st.station_pos) = 1
)
SELECT ok.case_id, step::INTEGER AS step, ok.start_ts + step * INTERVAL 1 HOUR AS ts,
       coalesce(base.mean24, 25.0) AS pm10_pred, chosen.station_code
FROM ok
LEFT JOIN chosen USING (case_id)
LEFT JOIN base ON base.case_id = chosen.case_id AND base.station_pos = chosen.station_pos
CROSS JOIN range(24) AS r(step)
