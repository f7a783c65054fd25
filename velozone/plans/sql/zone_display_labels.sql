-- Display label of every zone: name, comma, space, borough (null when either is null).
SELECT objectid AS zone_id, zone || ', ' || borough AS label FROM zone_shapes
WHERE (shape_type = 'Polygon' AND polygon IS NOT NULL) OR (shape_type = 'MultiPolygon' AND multipolygon IS NOT NULL)
