-- Statistics of the last 24 and 168 deduplicated rows of each series, row count and trend.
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
d AS (
    SELECT * FROM rows WHERE ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY case_id, station_pos, ts ORDER BY reading_pos) = 1
),
n AS (SELECT *, row_number() OVER (PARTITION BY case_id, station_pos ORDER BY ts DESC) AS rn FROM d)
SELECT case_id, station_pos::INTEGER AS station_pos,
       avg(pm10) FILTER (WHERE rn <= 24) AS mean_24h, max(pm10) FILTER (WHERE rn <= 24) AS max_24h,
       min(pm10) FILTER (WHERE rn <= 24) AS min_24h,
       CASE WHEN count(pm10) FILTER (WHERE rn <= 24) = 1 THEN 0.0 ELSE stddev_samp(pm10) FILTER (WHERE rn <= 24) END AS std_24h,
       avg(pm10) FILTER (WHERE rn <= 168) AS mean_7d, count(*) AS data_points,
       CASE WHEN count(pm10) FILTER (WHERE rn <= 24) >= 2
            THEN coalesce(regr_slope(pm10, -rn) FILTER (WHERE rn <= 24), 0.0) ELSE 0.0 END AS trend
FROM n GROUP BY ALL
