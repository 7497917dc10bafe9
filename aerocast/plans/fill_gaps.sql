-- Forward fill, then backward fill, then 0.0, per series, for the value, lag 1 and the 3-row mean.
WITH kept AS (
    SELECT * FROM case_documents
    QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY doc_file, case_pos) = 1
),
st AS (SELECT case_id, unnest(stations) AS s, unnest(range(len(stations))) AS station_pos FROM kept),
ent AS (SELECT case_id, station_pos, s.station_code AS station_code, s.latitude AS latitude, s.longitude AS longitude,
               unnest(s.history) AS h, unnest(range(len(s.history))) AS reading_pos FROM st),
rows AS (
    SELECT case_id, station_pos, station_code, latitude, longitude, reading_pos, h.timestamp AS timestamp, h.pm10 AS pm10,
           CASE WHEN regexp_full_match(h.timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(replace(h.timestamp, ' ', 'T'), '%Y-%m-%dT%H:%M:%S') END AS ts
    FROM ent
),
f AS (
    SELECT case_id, station_pos, reading_pos, ts, pm10, lag(pm10) OVER w AS lag_1,
           CASE WHEN count(pm10) OVER w3 = 3 THEN avg(pm10) OVER w3 END AS rolling_mean_3
    FROM rows WHERE ts IS NOT NULL
    WINDOW w AS (PARTITION BY case_id, station_pos ORDER BY ts, reading_pos),
           w3 AS (PARTITION BY case_id, station_pos ORDER BY ts, reading_pos ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
)
SELECT case_id, station_pos::INTEGER AS station_pos, reading_pos::INTEGER AS reading_pos,
       coalesce(last_value(pm10 IGNORE NULLS) OVER up, first_value(pm10 IGNORE NULLS) OVER down, 0.0) AS pm10,
       coalesce(last_value(lag_1 IGNORE NULLS) OVER up, first_value(lag_1 IGNORE NULLS) OVER down, 0.0) AS lag_1,
       coalesce(last_value(rolling_mean_3 IGNORE NULLS) OVER up, first_value(rolling_mean_3 IGNORE NULLS) OVER down, 0.0) AS rolling_mean_3
FROM f
WINDOW up AS (PARTITION BY case_id, station_pos ORDER BY ts, reading_pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
       down AS (PARTITION BY case_id, station_pos ORDER BY ts, reading_pos ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
