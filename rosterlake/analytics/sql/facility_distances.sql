-- The haversine distance of facilities less than a degree of latitude apart, each with itself too.
-- uses: silver_provider
WITH located AS (
    SELECT ccn, radians(latitude) AS north, radians(longitude) AS east
    FROM silver_provider
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
)
SELECT a.ccn, b.ccn AS other,
       2 * 6371 * asin(least(1, sqrt(
           pow(sin((a.north - b.north) / 2), 2)
           + cos(a.north) * cos(b.north) * pow(sin((a.east - b.east) / 2), 2)))) AS km
FROM located a JOIN located b ON b.north BETWEEN a.north - radians(1) AND a.north + radians(1)
