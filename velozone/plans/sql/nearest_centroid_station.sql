-- The nearest bike station position to every zone centroid (great-circle metres), ties by id then position.
WITH c AS (SELECT * FROM ({{zone_centroid_points}}) WHERE longitude IS NOT NULL AND latitude IS NOT NULL),
s AS (SELECT * FROM ({{stations}}) WHERE station_id IS NOT NULL)
SELECT zone_id, station_id, distance FROM (
  SELECT c.zone_id, s.station_id, s.latitude, s.longitude,
         2 * 6371008.8 * asin(sqrt(least(
           sin((radians(s.latitude) - radians(c.latitude)) / 2) ^ 2
           + cos(radians(c.latitude)) * cos(radians(s.latitude)) * sin((radians(s.longitude) - radians(c.longitude)) / 2) ^ 2,
           1.0))) AS distance,
         row_number() OVER (PARTITION BY c.zone_id ORDER BY distance, s.station_id, s.latitude, s.longitude) AS rn
  FROM c CROSS JOIN s)
WHERE rn = 1
