-- Midpoint of the zones' bounding box.
SELECT (xmin + xmax) / 2 AS longitude, (ymin + ymax) / 2 AS latitude FROM ({{zone_bounds}})
