-- Missing clock hours of each case series from its first value to the last whole hour before the start.
WITH kept AS (
    SELECT * FROM case_documents QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY doc_file, case_pos) = 1
),
s AS (
    SELECT case_id, unnest(stations) AS st, generate_subscripts(stations, 1) - 1 AS station_pos,
           CASE WHEN regexp_full_match(target.prediction_start_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN date_trunc('hour', try_strptime(target.prediction_start_time, '%Y-%m-%dT%H:%M:%S')) END AS ends
    FROM kept
),
e AS (SELECT case_id, station_pos, ends, unnest(st.history) AS h FROM s WHERE ends IS NOT NULL),
p AS (
    SELECT DISTINCT case_id, station_pos, ends, date_trunc('hour', try_strptime(replace(h.timestamp, ' ', 'T'), '%Y-%m-%dT%H:%M:%S')) AS h
    FROM e WHERE h.pm10 IS NOT NULL AND regexp_full_match(h.timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}')
),
q AS (SELECT * FROM p WHERE h < ends),
every_hour AS (
    SELECT case_id, station_pos, unnest(generate_series(min(h), any_value(ends) - INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS h
    FROM q GROUP BY case_id, station_pos
),
missing AS (
    SELECT case_id, station_pos, h - row_number() OVER (PARTITION BY case_id, station_pos ORDER BY h) * INTERVAL 1 HOUR AS run
    FROM every_hour ANTI JOIN q USING (case_id, station_pos, h)
),
runs AS (SELECT case_id, station_pos, count(*) AS n FROM missing GROUP BY case_id, station_pos, run),
totals AS (SELECT case_id, station_pos, sum(n)::BIGINT AS missing_hours, count(*) AS gaps, max(n) AS longest FROM runs GROUP BY ALL),
present AS (SELECT DISTINCT case_id, station_pos FROM q)
SELECT s.case_id, s.station_pos::INTEGER AS station_pos, s.st.station_code AS station_code,
       CASE WHEN present.case_id IS NOT NULL THEN coalesce(missing_hours, 0) END AS missing_hours,
       CASE WHEN present.case_id IS NOT NULL THEN coalesce(gaps, 0) END AS gaps,
       CASE WHEN present.case_id IS NOT NULL THEN coalesce(longest, 0) END AS longest_gap_hours
FROM s LEFT JOIN present USING (case_id, station_pos) LEFT JOIN totals USING (case_id, station_pos)
WHERE s.ends IS NOT NULL
