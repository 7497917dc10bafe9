-- Exact mean of non-null values among the last 24 entries (array order), half away from zero, else 25.0.
WITH kept AS (
    SELECT * FROM case_documents
    QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY doc_file, case_pos) = 1
),
st AS (
    SELECT case_id, unnest(stations) AS s, unnest(range(len(stations))) AS station_pos FROM kept
),
ent AS (
    SELECT case_id, station_pos, unnest(s.history).pm10 AS pm10, unnest(range(len(s.history))) AS reading_pos,
           len(s.history) AS n
    FROM st
),
m AS (
    SELECT case_id, station_pos,
           round(sum(pm10::DECIMAL(38, 15)) / count(pm10) + 1e-9 * sign(sum(pm10)), 1)::DOUBLE AS mean24
    FROM ent WHERE reading_pos >= n - 24 AND pm10 IS NOT NULL GROUP BY ALL
)
SELECT st.case_id, st.station_pos::INTEGER AS station_pos, coalesce(m.mean24, 25.0) AS baseline
FROM st LEFT JOIN m ON m.case_id = st.case_id AND m.station_pos = st.station_pos
