-- Businesses within the search radius of every zone centroid, and whether 50 results truncate them.
SELECT c.zone_id, coalesce(n.in_radius, 0)::BIGINT AS in_radius, coalesce(n.in_radius, 0) > 50 AS truncated
FROM (SELECT zone_id FROM ({{zone_centroid_points}}) WHERE longitude IS NOT NULL AND latitude IS NOT NULL) c
LEFT JOIN (SELECT zone_id, count(*) AS in_radius FROM ({{centroid_business_distances}}) GROUP BY zone_id) n USING (zone_id)
