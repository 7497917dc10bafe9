-- Mean value across a case's stations per timestamp, located at the mean of per-timestamp mean positions.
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
per_station AS (SELECT case_id, ts, station_pos, sum(pm10) AS total, count(*) AS n, latitude, longitude
                FROM rows WHERE ts IS NOT NULL AND pm10 IS NOT NULL GROUP BY ALL),
p AS (SELECT case_id, ts, sum(total) / sum(n) AS pm10, count(*) AS stations, avg(latitude) AS lat, avg(longitude) AS lon
      FROM per_station GROUP BY ALL)
SELECT case_id, ts, 'AGGREGATED' AS station_code, pm10, stations,
       avg(lat) OVER (PARTITION BY case_id) AS latitude, avg(lon) OVER (PARTITION BY case_id) AS longitude
FROM p
