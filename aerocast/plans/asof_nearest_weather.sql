-- Nearest weather record within two hours per reading (earlier record, then lower position, on ties).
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
wx AS (
    SELECT case_id, w.date AS d, pos AS weather_pos,
           CASE WHEN regexp_full_match(w.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(replace(w.date, ' ', 'T'), '%Y-%m-%dT%H:%M:%S') END AS wts
    FROM (SELECT case_id, unnest(weather) AS w, unnest(range(len(weather))) AS pos FROM kept)
),
m AS (
    SELECT r.case_id, r.station_pos, r.reading_pos, wx.weather_pos, wx.wts,
           row_number() OVER (PARTITION BY r.case_id, r.station_pos, r.reading_pos
                              ORDER BY abs(epoch(wx.wts) - epoch(r.ts)), wx.wts, wx.weather_pos) AS k
    FROM rows r JOIN wx ON wx.case_id = r.case_id AND wx.wts IS NOT NULL
         AND wx.wts BETWEEN r.ts - INTERVAL 2 HOUR AND r.ts + INTERVAL 2 HOUR
    WHERE r.ts IS NOT NULL
)
SELECT r.case_id, r.station_pos::INTEGER AS station_pos, r.reading_pos::INTEGER AS reading_pos,
       m.weather_pos::INTEGER AS weather_pos, m.wts AS weather_date,
       (datediff('minute', r.ts, m.wts))::BIGINT AS gap_minutes
FROM rows r LEFT JOIN (SELECT * FROM m WHERE k = 1) m USING (case_id, station_pos, reading_pos)
WHERE r.ts IS NOT NULL
