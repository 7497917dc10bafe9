-- Days above the daily limit of 50 per station and year, of days with at least 18 hourly means.
WITH r AS (
    SELECT station_code, timestamp, pm10 FROM pm10_readings WHERE timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY station_code, timestamp
                               ORDER BY loaded_at DESC, pm10 IS NOT NULL DESC, pm10 DESC, source_file DESC) = 1
),
hourly AS (SELECT station_code, date_trunc('hour', timestamp) AS h, avg(pm10) AS v FROM r WHERE pm10 IS NOT NULL GROUP BY ALL),
daily AS (SELECT station_code, h::DATE AS day, avg(v) AS v FROM hourly GROUP BY ALL HAVING count(*) >= 18)
SELECT station_code, year(day)::INTEGER AS year, count(*) AS valid_days, count(*) FILTER (WHERE round(v, 6) > 50) AS exceedance_days,
       avg(v) AS annual_mean, count(*) FILTER (WHERE round(v, 6) > 50) > 35 AS over_limit
FROM daily GROUP BY ALL
