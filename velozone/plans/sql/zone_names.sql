-- Key, name and borough of every zone with a polygon geometry.
SELECT objectid AS zone_id, zone AS zone_name, borough FROM zone_shapes
WHERE (shape_type = 'Polygon' AND polygon IS NOT NULL) OR (shape_type = 'MultiPolygon' AND multipolygon IS NOT NULL)
