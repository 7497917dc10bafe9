-- Per delivery file: timed rows, rows later than 24 hours, largest delay in hours, rows without time.
SELECT source_file,
       count(*) FILTER (WHERE timestamp IS NOT NULL) AS rows,
       count(*) FILTER (WHERE timestamp IS NOT NULL AND epoch_us(loaded_at) - epoch_us(timestamp) > 24 * 3600 * 1e6) AS late_rows,
       max((epoch_us(loaded_at) - epoch_us(timestamp)) / 3600e6) FILTER (WHERE timestamp IS NOT NULL) AS max_delay_hours,
       count(*) FILTER (WHERE timestamp IS NULL) AS null_time_rows
FROM pm10_readings GROUP BY source_file
