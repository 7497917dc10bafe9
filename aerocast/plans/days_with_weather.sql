-- Per workbook day (Jan 1 to Dec 29) with enough rows: stations passing coverage and city weather reports.
WITH t AS (
    SELECT *, coalesce(DateTime,
        CASE WHEN regexp_full_match(DATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}')
             THEN try_strptime(replace(DATE, ' ', 'T'), '%Y-%m-%dT%H:%M:%S') END) AS ts
    FROM pm10_wide
),
-- Missing values become NaN so that the unpivot keeps them; they count as missing below.
tt AS (SELECT source_file, row_no, ts, coalesce(COLUMNS(* EXCLUDE (source_file, row_no, ts, DateTime, DATE)), 'NaN'::DOUBLE)
       FROM t WHERE ts IS NOT NULL),
uu AS (UNPIVOT tt ON COLUMNS(* EXCLUDE (source_file, row_no, ts)) INTO NAME station_header VALUE v),
u AS (SELECT source_file, row_no, ts, station_header, CASE WHEN NOT isnan(v) THEN v END AS pm10 FROM uu),
wx AS (
    SELECT left(source_file, 4) || '_PM10_1g' AS source_file, wts::DATE AS day, count(*) AS weather_reports
    FROM (SELECT *, CASE WHEN regexp_full_match(DATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}')
                         THEN try_strptime(replace(DATE, ' ', 'T'), '%Y-%m-%dT%H:%M:%S') END AS wts FROM weather_reports)
    WHERE wx_station = '90000099999' AND wts IS NOT NULL AND year(wts) = left(source_file, 4)::INTEGER
    GROUP BY ALL
),
g AS (SELECT source_file, ts::DATE AS day, station_header, count(*) AS day_rows, count(pm10) AS vals FROM u GROUP BY ALL),
cov AS (SELECT *, day_rows >= 12 AS day_ok, day_rows >= 12 AND vals >= 12 AND (day_rows - vals) / day_rows < 0.5 AS station_ok
        FROM g WHERE year(day) = left(source_file, 4)::INTEGER AND day <= make_date(left(source_file, 4)::INTEGER, 12, 29)),
per_day AS (SELECT source_file, day, count(*) FILTER (WHERE station_ok) AS stations_ok FROM cov GROUP BY ALL HAVING bool_or(day_ok))
SELECT per_day.source_file, per_day.day, stations_ok, coalesce(weather_reports, 0) AS weather_reports,
       stations_ok >= 1 AND coalesce(weather_reports, 0) >= 1 AS kept
FROM per_day LEFT JOIN wx USING (source_file, day)
