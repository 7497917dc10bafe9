-- Per delivered document: cases, stations, entries, unparsable times, null values, cases without weather, resends.
WITH d AS (
    SELECT *, row_number() OVER (PARTITION BY case_id ORDER BY doc_file, case_pos) > 1 AS rep FROM case_documents
),
e AS (
    SELECT doc_file, case_id, case_pos, unnest(s.history) AS h
    FROM (SELECT doc_file, case_id, case_pos, unnest(stations) AS s FROM d)
),
ec AS (
    SELECT doc_file, count(*) AS entries,
           count(*) FILTER (WHERE NOT coalesce(regexp_full_match(h.timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}')
                                   AND try_strptime(replace(h.timestamp, ' ', 'T'), '%Y-%m-%dT%H:%M:%S') IS NOT NULL, false)) AS bad_times,
           count(*) FILTER (WHERE h.pm10 IS NULL) AS null_values
    FROM e GROUP BY doc_file
),
dc AS (
    SELECT doc_file, count(*) AS cases, sum(coalesce(len(stations), 0)) AS stations,
           count(*) FILTER (WHERE weather IS NULL OR len(weather) = 0) AS no_weather, count(*) FILTER (WHERE rep) AS repeated_cases
    FROM d GROUP BY doc_file
)
SELECT dc.doc_file, cases, stations::BIGINT AS stations, coalesce(entries, 0) AS entries, coalesce(bad_times, 0) AS bad_times,
       coalesce(null_values, 0) AS null_values, no_weather, repeated_cases
FROM dc LEFT JOIN ec USING (doc_file)
