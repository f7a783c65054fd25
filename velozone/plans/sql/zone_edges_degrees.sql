-- Ring segments of every zone in degrees, with the part they belong to.
SELECT zone_id, part, x1, y1, x2, y2 FROM (
  SELECT zone_id, part, longitude AS x1, latitude AS y1,
         lead(longitude) OVER (PARTITION BY zone_id, part, ring ORDER BY vertex) AS x2,
         lead(latitude) OVER (PARTITION BY zone_id, part, ring ORDER BY vertex) AS y2
  FROM ({{zone_vertices_degrees}}))
WHERE x2 IS NOT NULL
