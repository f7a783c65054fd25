-- Bounding box of all zones in degrees.
SELECT min(longitude) AS xmin, min(latitude) AS ymin, max(longitude) AS xmax, max(latitude) AS ymax
FROM ({{zone_vertices_degrees}})
