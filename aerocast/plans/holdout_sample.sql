-- One sample per series of >= 24 entries: k = floor(0.8 n); entry k gives the label and its time.
WITH kept AS (
    SELECT * FROM case_documents
    QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY doc_file, case_pos) = 1
),
st AS (SELECT case_id, unnest(stations) AS s, unnest(range(len(stations))) AS station_pos FROM kept),
h AS (SELECT case_id, station_pos, len(s.history) AS entries, floor(len(s.history) * 0.8)::INTEGER AS k, s.history AS hist
      FROM st WHERE len(s.history) >= 24)
SELECT case_id, station_pos::INTEGER AS station_pos, entries::INTEGER AS entries, k, hist[k + 1].pm10 AS label,
       CASE WHEN regexp_full_match(hist[k + 1].timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_strptime(replace(hist[k + 1].timestamp, ' ', 'T'), '%Y-%m-%dT%H:%M:%S') END AS label_time
FROM h
