-- Area centroid of every zone in degrees: shoelace sums per ring relative to its first vertex,
-- shells weighing +|area| and holes -|area|; zero total area gives nulls.
WITH s AS (
  SELECT zone_id, part, ring, vertex, longitude AS x, latitude AS y,
         lead(longitude) OVER w AS x2, lead(latitude) OVER w AS y2,
         first_value(longitude) OVER w AS x0, first_value(latitude) OVER w AS y0
  FROM ({{zone_vertices_degrees}})
  WINDOW w AS (PARTITION BY zone_id, part, ring ORDER BY vertex)),
t AS (SELECT zone_id, part, ring, x0, y0, (x - x0) * (y2 - y0) - (x2 - x0) * (y - y0) AS c,
             x + x2 - 2 * x0 AS sx, y + y2 - 2 * y0 AS sy
      FROM s WHERE x2 IS NOT NULL),
r AS (SELECT zone_id, part, ring, any_value(x0) AS x0, any_value(y0) AS y0, sum(c) AS a2,
             sum(sx * c) AS mx, sum(sy * c) AS my FROM t GROUP BY zone_id, part, ring),
w AS (SELECT zone_id, abs(a2) / 2 * CASE WHEN ring = 0 THEN 1 ELSE -1 END AS w,
             CASE WHEN a2 <> 0 THEN x0 + mx / (a2 * 3) ELSE 0 END AS cx,
             CASE WHEN a2 <> 0 THEN y0 + my / (a2 * 3) ELSE 0 END AS cy FROM r)
SELECT zone_id, CASE WHEN sum(w) <> 0 THEN sum(w * cx) / sum(w) END AS longitude,
       CASE WHEN sum(w) <> 0 THEN sum(w * cy) / sum(w) END AS latitude
FROM w GROUP BY zone_id
