-- Codes listed at least twice: listings, first row and the largest distance between listed positions.
WITH g AS (SELECT station_code, count(*) AS listings, min(registry_row)::INTEGER AS first_row
           FROM station_registry GROUP BY station_code HAVING count(*) >= 2),
located AS (SELECT * FROM station_registry WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
pairs AS (
    SELECT a.station_code, max(sqrt((a.latitude - b.latitude) * (a.latitude - b.latitude)
                                    + (a.longitude - b.longitude) * (a.longitude - b.longitude))) AS spread
    FROM located a JOIN located b USING (station_code) GROUP BY a.station_code
)
SELECT g.station_code, listings, first_row, coalesce(spread, 0.0) AS spread
FROM g LEFT JOIN pairs USING (station_code)
