-- Lagged values 1, 2, 3, 6, 12, 24 and 48 rows back within each (case, station) series.
WITH kept AS (
    SELECT * FROM case_documents
    QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY doc_file, case_pos) = 1
),
st AS (SELECT case_id, unnest(stations) AS s, unnest(range(len(stations))) AS station_pos FROM kept),
ent AS (
    SELECT case_id, station_pos, unnest(s.history) AS h, unnest(range(len(s.history))) AS reading_pos FROM st
),
rows AS (
    SELECT case_id, station_pos, reading_pos, h.pm10 AS pm10,
           CASE WHEN regexp_full_match(h.timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(replace(h.timestamp, ' ', 'T'), '%Y-%m-%dT%H:%M:%S') END AS ts
    FROM ent
)
SELECT case_id, station_pos::INTEGER AS station_pos, reading_pos::INTEGER AS reading_pos, ts,
       lag(pm10, 1) OVER w AS lag_1, lag(pm10, 2) OVER w AS lag_2, lag(pm10, 3) OVER w AS lag_3,
       lag(pm10, 6) OVER w AS lag_6, lag(pm10, 12) OVER w AS lag_12, lag(pm10, 24) OVER w AS lag_24,
       lag(pm10, 48) OVER w AS lag_48
FROM rows WHERE ts IS NOT NULL
WINDOW w AS (PARTITION BY case_id, station_pos ORDER BY ts, reading_pos)
