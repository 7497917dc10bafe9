-- Long station readings of timed workbook rows, one per non-null station value.
WITH t AS (
    SELECT *, coalesce(DateTime,
        CASE WHEN regexp_full_match(DATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}')
             THEN try_strptime(replace(DATE, ' ', 'T'), '%Y-%m-%dT%H:%M:%S') END) AS ts
    FROM pm10_wide
)
SELECT source_file, row_no::INTEGER AS row_no, ts, station_code, pm10
FROM (UNPIVOT (SELECT * EXCLUDE (DateTime, DATE) FROM t WHERE ts IS NOT NULL)
      ON COLUMNS(* EXCLUDE (source_file, row_no, ts)) INTO NAME station_code VALUE pm10)
WHERE pm10 IS NOT NULL
