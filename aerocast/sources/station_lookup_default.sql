-- Registry position of every workbook station header, else the default point.
WITH h AS (SELECT column_name AS station_header FROM (DESCRIBE pm10_wide) WHERE column_type = 'DOUBLE'),
reg AS (SELECT station_code, latitude, longitude FROM station_registry
        QUALIFY row_number() OVER (PARTITION BY station_code ORDER BY registry_row) = 1)
SELECT h.station_header,
       CASE WHEN r1.station_code IS NOT NULL THEN r1.latitude WHEN r2.station_code IS NOT NULL THEN r2.latitude ELSE 50.057678 END AS latitude,
       CASE WHEN r1.station_code IS NOT NULL THEN r1.longitude WHEN r2.station_code IS NOT NULL THEN r2.longitude ELSE 19.926189 END AS longitude,
       r1.station_code IS NOT NULL OR r2.station_code IS NOT NULL AS matched
FROM h
LEFT JOIN reg r1 ON r1.station_code = replace(h.station_header, 'PM10_', '')
LEFT JOIN reg r2 ON r2.station_code = h.station_header AND starts_with(h.station_header, 'Mp')
