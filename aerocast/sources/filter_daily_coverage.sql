-- Day rows and values per file, day and station column, with the day and station gates.
WITH t AS (
    SELECT *, coalesce(DateTime,
        CASE WHEN regexp_full_match(DATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}')
             THEN try_strptime(replace(DATE, ' ', 'T'), '%Y-%m-%dT%H:%M:%S') END) AS ts
    FROM pm10_wide
),
-- Missing values become NaN so that the unpivot keeps them; they count as missing below.
tt AS (SELECT source_file, row_no, ts, coalesce(COLUMNS(* EXCLUDE (source_file, row_no, ts, DateTime, DATE)), 'NaN'::DOUBLE)
       FROM t WHERE ts IS NOT NULL),
uu AS (
    UNPIVOT tt ON COLUMNS(* EXCLUDE (source_file, row_no, ts)) INTO NAME station_header VALUE v
),
u AS (SELECT source_file, row_no, ts, station_header, CASE WHEN NOT isnan(v) THEN v END AS pm10 FROM uu),
g AS (SELECT source_file, ts::DATE AS day, station_header, count(*) AS day_rows, count(pm10) AS "values" FROM u GROUP BY ALL)
SELECT *, day_rows >= 12 AS day_ok,
       day_rows >= 12 AND "values" >= 12 AND (day_rows - "values") / day_rows < 0.5 AS station_ok
FROM g
