-- One entry per series timestamp (lowest array position), numbered by time.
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
firsts AS (
    SELECT * FROM rows WHERE ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY case_id, station_pos, ts ORDER BY reading_pos) = 1
)
SELECT case_id, station_pos::INTEGER AS station_pos, ts, reading_pos::INTEGER AS reading_pos, pm10,
       (row_number() OVER (PARTITION BY case_id, station_pos ORDER BY ts) - 1)::INTEGER AS pos
FROM firsts
