-- Look-ahead-free features: history cut at the start, windows before the current row, forward fill only.
WITH kept AS (
    SELECT * FROM case_documents
    QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY doc_file, case_pos) = 1
),
st AS (SELECT case_id, unnest(stations) AS s, unnest(range(len(stations))) AS station_pos FROM kept),
ent AS (SELECT case_id, station_pos, unnest(s.history) AS h, unnest(range(len(s.history))) AS reading_pos FROM st),
rows AS (
    SELECT case_id, station_pos, reading_pos, h.pm10 AS pm10,
           CASE WHEN regexp_full_match(h.timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(replace(h.timestamp, ' ', 'T'), '%Y-%m-%dT%H:%M:%S') END AS ts
    FROM ent
),
starts AS (
    SELECT case_id, try_strptime(target.prediction_start_time, '%Y-%m-%dT%H:%M:%S') AS start_ts FROM kept
    WHERE regexp_full_match(target.prediction_start_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
),
cut AS (SELECT rows.* FROM rows JOIN starts USING (case_id) WHERE rows.ts IS NOT NULL AND starts.start_ts IS NOT NULL AND rows.ts < starts.start_ts),
f AS (
    SELECT *, lag(pm10) OVER w AS l1,
           CASE WHEN count(pm10) OVER w3 = 3 THEN avg(pm10) OVER w3 END AS m3,
           CASE WHEN count(pm10) OVER w24 = 24 THEN avg(pm10) OVER w24 END AS m24
    FROM cut
    WINDOW w AS (PARTITION BY case_id, station_pos ORDER BY ts, reading_pos),
           w3 AS (PARTITION BY case_id, station_pos ORDER BY ts, reading_pos ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
           w24 AS (PARTITION BY case_id, station_pos ORDER BY ts, reading_pos ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
),
g AS (
    SELECT case_id, station_pos, reading_pos, pm10,
           coalesce(last_value(l1 IGNORE NULLS) OVER up, 0.0) AS lag_1,
           coalesce(last_value(m3 IGNORE NULLS) OVER up, 0.0) AS rolling_mean_3,
           coalesce(last_value(m24 IGNORE NULLS) OVER up, 0.0) AS rolling_mean_24
    FROM f
    WINDOW up AS (PARTITION BY case_id, station_pos ORDER BY ts, reading_pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT case_id, station_pos::INTEGER AS station_pos, reading_pos::INTEGER AS reading_pos, pm10, lag_1, rolling_mean_3, rolling_mean_24
FROM g WHERE pm10 IS NOT NULL
