-- Every vertex of every zone ring converted from projected US survey feet to degrees by the
-- inverse Lambert conformal conic (GRS80; parallels 41 deg 02 min and 40 deg 40 min N;
-- origin 40 deg 10 min N, 74 deg W; false easting 300000 m), latitude by fixed-point iteration.
WITH shapes AS (
  SELECT objectid AS zone_id, CASE WHEN shape_type = 'Polygon' THEN [polygon] ELSE multipolygon END AS g
  FROM zone_shapes
  WHERE (shape_type = 'Polygon' AND polygon IS NOT NULL) OR (shape_type = 'MultiPolygon' AND multipolygon IS NOT NULL)),
parts AS (SELECT zone_id, unnest(g) AS rings, generate_subscripts(g, 1) - 1 AS part FROM shapes),
rings AS (SELECT zone_id, part, unnest(rings) AS verts, generate_subscripts(rings, 1) - 1 AS ring FROM parts),
verts AS (SELECT zone_id, part, ring, unnest(verts) AS v, generate_subscripts(verts, 1) - 1 AS vertex FROM rings),
p AS (SELECT 6378137.0 AS a, 1 / 298.257222101 AS f, radians(41 + 2 / 60) AS p1, radians(40 + 40 / 60) AS p2,
             radians(40 + 10 / 60) AS p0, radians(-74.0) AS l0, 300000.0 AS fe, 1200 / 3937 AS unit),
e AS (SELECT *, sqrt(2 * f - f * f) AS e FROM p),
m AS (SELECT *,
        cos(p1) / sqrt(1 - e * e * sin(p1) ^ 2) AS m1, cos(p2) / sqrt(1 - e * e * sin(p2) ^ 2) AS m2,
        tan(pi() / 4 - p1 / 2) / ((1 - e * sin(p1)) / (1 + e * sin(p1))) ^ (e / 2) AS t1,
        tan(pi() / 4 - p2 / 2) / ((1 - e * sin(p2)) / (1 + e * sin(p2))) ^ (e / 2) AS t2,
        tan(pi() / 4 - p0 / 2) / ((1 - e * sin(p0)) / (1 + e * sin(p0))) ^ (e / 2) AS t0 FROM e),
n AS (SELECT *, (ln(m1) - ln(m2)) / (ln(t1) - ln(t2)) AS n FROM m),
c AS (SELECT *, m1 / (n * t1 ^ n) AS big_f FROM n),
k AS (SELECT *, a * big_f * t0 ^ n AS rho0 FROM c),
s1 AS (SELECT verts.zone_id, part, ring, vertex, k.*,
              v.x * unit - fe AS xe, rho0 - v.y * unit AS yn FROM verts, k),
s2 AS (SELECT *, (sqrt(xe * xe + yn * yn) / (a * big_f)) ^ (1 / n) AS t, atan2(xe, yn) AS theta FROM s1),
s3 AS (SELECT *, pi() / 2 - 2 * atan(t) AS phi FROM s2),
i1 AS (SELECT * REPLACE (pi() / 2 - 2 * atan(t * ((1 - e * sin(phi)) / (1 + e * sin(phi))) ^ (e / 2)) AS phi) FROM s3),
i2 AS (SELECT * REPLACE (pi() / 2 - 2 * atan(t * ((1 - e * sin(phi)) / (1 + e * sin(phi))) ^ (e / 2)) AS phi) FROM i1),
i3 AS (SELECT * REPLACE (pi() / 2 - 2 * atan(t * ((1 - e * sin(phi)) / (1 + e * sin(phi))) ^ (e / 2)) AS phi) FROM i2),
i4 AS (SELECT * REPLACE (pi() / 2 - 2 * atan(t * ((1 - e * sin(phi)) / (1 + e * sin(phi))) ^ (e / 2)) AS phi) FROM i3),
i5 AS (SELECT * REPLACE (pi() / 2 - 2 * atan(t * ((1 - e * sin(phi)) / (1 + e * sin(phi))) ^ (e / 2)) AS phi) FROM i4),
i6 AS (SELECT * REPLACE (pi() / 2 - 2 * atan(t * ((1 - e * sin(phi)) / (1 + e * sin(phi))) ^ (e / 2)) AS phi) FROM i5),
i7 AS (SELECT * REPLACE (pi() / 2 - 2 * atan(t * ((1 - e * sin(phi)) / (1 + e * sin(phi))) ^ (e / 2)) AS phi) FROM i6)
SELECT zone_id, part::INT AS part, ring::INT AS ring, vertex::INT AS vertex,
       degrees(theta / n + l0) AS longitude, degrees(phi) AS latitude
FROM i7
