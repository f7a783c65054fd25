-- Great-circle metres (sphere of 6371008.8 m, rounded to 3 decimals) from every zone centroid to
-- every latest directory business with a position, within the 3000 m search radius.
WITH c AS (SELECT * FROM ({{zone_centroid_points}}) WHERE longitude IS NOT NULL AND latitude IS NOT NULL),
b AS (SELECT * FROM ({{venue_latest_versions}}) WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
SELECT * FROM (
  SELECT c.zone_id, b.business_id, b.rating, b.review_count,
         round(2 * 6371008.8 * asin(sqrt(least(
           sin((radians(b.latitude) - radians(c.latitude)) / 2) ^ 2
           + cos(radians(c.latitude)) * cos(radians(b.latitude)) * sin((radians(b.longitude) - radians(c.longitude)) / 2) ^ 2,
           1.0))), 3) AS distance
  FROM c CROSS JOIN b)
WHERE distance <= 3000
