-- One row per exact station code: its first listed row's name and coordinates, and listing count.
SELECT station_code, station_name, latitude, longitude,
       count(*) OVER (PARTITION BY station_code) AS listings,
       latitude IS NOT NULL AND longitude IS NOT NULL AS has_coordinates
FROM station_registry
QUALIFY row_number() OVER (PARTITION BY station_code ORDER BY registry_row) = 1
