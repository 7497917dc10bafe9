-- Calendar fields of every parsable history time (Monday = 0, season 1 = Dec-Feb).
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
)
SELECT case_id, station_pos::INTEGER AS station_pos, reading_pos::INTEGER AS reading_pos,
       hour(ts)::INTEGER AS hour, isodow(ts)::INTEGER - 1 AS day_of_week, month(ts)::INTEGER AS month,
       dayofyear(ts)::INTEGER AS day_of_year,
       sin(2 * pi() * hour(ts) / 24) AS hour_sin, cos(2 * pi() * hour(ts) / 24) AS hour_cos,
       sin(2 * pi() * (isodow(ts) - 1) / 7) AS dow_sin, cos(2 * pi() * (isodow(ts) - 1) / 7) AS dow_cos,
       (isodow(ts) - 1 >= 5)::INTEGER AS is_weekend,
       (hour(ts) IN (7, 8, 9, 17, 18, 19))::INTEGER AS is_rush_hour,
       (hour(ts) >= 22 OR hour(ts) <= 5)::INTEGER AS is_night,
       ((month(ts) % 12 + 3) // 3)::INTEGER AS season, (hour(ts) * hour(ts))::INTEGER AS hour_squared
FROM rows WHERE ts IS NOT NULL
