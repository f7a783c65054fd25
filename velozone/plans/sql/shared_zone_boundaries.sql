-- Pairs of zones with a common boundary segment (a ring segment of both), and their common vertices.
WITH shapes AS (
  SELECT objectid AS zone_id, CASE WHEN shape_type = 'Polygon' THEN [polygon] ELSE multipolygon END AS g
  FROM zone_shapes
  WHERE (shape_type = 'Polygon' AND polygon IS NOT NULL) OR (shape_type = 'MultiPolygon' AND multipolygon IS NOT NULL)),
parts AS (SELECT zone_id, unnest(g) AS rings, generate_subscripts(g, 1) AS part FROM shapes),
rings AS (SELECT zone_id, part, unnest(rings) AS verts, generate_subscripts(rings, 1) AS ring FROM parts),
verts AS (SELECT zone_id, part, ring, unnest(verts) AS v, generate_subscripts(verts, 1) AS i FROM rings),
seg AS (SELECT zone_id, v.x AS x1, v.y AS y1, lead(v.x) OVER w AS x2, lead(v.y) OVER w AS y2
        FROM verts WINDOW w AS (PARTITION BY zone_id, part, ring ORDER BY i)),
e AS (SELECT DISTINCT zone_id,
             CASE WHEN (x1, y1) <= (x2, y2) THEN x1 ELSE x2 END AS ax, CASE WHEN (x1, y1) <= (x2, y2) THEN y1 ELSE y2 END AS ay,
             CASE WHEN (x1, y1) <= (x2, y2) THEN x2 ELSE x1 END AS bx, CASE WHEN (x1, y1) <= (x2, y2) THEN y2 ELSE y1 END AS by
      FROM seg WHERE x2 IS NOT NULL AND (x1 <> x2 OR y1 <> y2)),
pairs AS (SELECT DISTINCT a.zone_id AS zone_a, b.zone_id AS zone_b FROM e a JOIN e b
          ON a.ax = b.ax AND a.ay = b.ay AND a.bx = b.bx AND a.by = b.by AND a.zone_id < b.zone_id),
pts AS (SELECT DISTINCT zone_id, v.x AS x, v.y AS y FROM verts)
SELECT p.zone_a, p.zone_b, count(*)::BIGINT AS shared_vertices
FROM pairs p JOIN pts a ON a.zone_id = p.zone_a JOIN pts b ON b.zone_id = p.zone_b AND a.x = b.x AND a.y = b.y
GROUP BY p.zone_a, p.zone_b
