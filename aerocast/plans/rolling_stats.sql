-- Trailing means and sample deviations over 3, 6, 12, 24 rows, NULL unless the window is full and non-null.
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
)
SELECT case_id, station_pos::INTEGER AS station_pos, reading_pos::INTEGER AS reading_pos,
       CASE WHEN count(pm10) OVER w3 = 3 THEN avg(pm10) OVER w3 END AS rolling_mean_3,
       CASE WHEN count(pm10) OVER w3 = 3 THEN stddev_samp(pm10) OVER w3 END AS rolling_std_3,
       CASE WHEN count(pm10) OVER w6 = 6 THEN avg(pm10) OVER w6 END AS rolling_mean_6,
       CASE WHEN count(pm10) OVER w6 = 6 THEN stddev_samp(pm10) OVER w6 END AS rolling_std_6,
       CASE WHEN count(pm10) OVER w12 = 12 THEN avg(pm10) OVER w12 END AS rolling_mean_12,
       CASE WHEN count(pm10) OVER w12 = 12 THEN stddev_samp(pm10) OVER w12 END AS rolling_std_12,
       CASE WHEN count(pm10) OVER w24 = 24 THEN avg(pm10) OVER w24 END AS rolling_mean_24,
       CASE WHEN count(pm10) OVER w24 = 24 THEN stddev_samp(pm10) OVER w24 END AS rolling_std_24
FROM rows WHERE ts IS NOT NULL
WINDOW w3 AS (PARTITION BY case_id, station_pos ORDER BY ts, reading_pos ROWS BETWEEN 2 PRECEDING AND CURRENT ROW),
       w6 AS (PARTITION BY case_id, station_pos ORDER BY ts, reading_pos ROWS BETWEEN 5 PRECEDING AND CURRENT ROW),
       w12 AS (PARTITION BY case_id, station_pos ORDER BY ts, reading_pos ROWS BETWEEN 11 PRECEDING AND CURRENT ROW),
       w24 AS (PARTITION BY case_id, station_pos ORDER BY ts, reading_pos ROWS BETWEEN 23 PRECEDING AND CURRENT ROW)
