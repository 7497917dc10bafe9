-- Rows of each requested year's reading and weather files; empty when either source has no file.
WITH y AS (SELECT unnest(range(2019, 2024))::INTEGER AS year),
r AS (SELECT left(source_file, 4)::INTEGER AS year, count(*) AS n FROM pm10_readings
      WHERE regexp_full_match(source_file, '[0-9]{4}_PM10_1g') GROUP BY ALL),
w AS (SELECT left(source_file, 4)::INTEGER AS year, count(*) AS n FROM weather_reports
      WHERE regexp_full_match(source_file, '[0-9]{4}\.csv') GROUP BY ALL),
t AS (SELECT y.year, coalesce(r.n, 0) AS reading_rows, coalesce(w.n, 0) AS weather_rows
      FROM y LEFT JOIN r USING (year) LEFT JOIN w USING (year))
SELECT * FROM t WHERE (SELECT max(reading_rows) FROM t) > 0 AND (SELECT max(weather_rows) FROM t) > 0
