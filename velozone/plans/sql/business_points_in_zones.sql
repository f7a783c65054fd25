-- Business positions matched to every zone that strictly contains them: odd crossings of an eastward ray
-- within one part, and on no edge of the zone.
WITH pts AS (SELECT DISTINCT longitude AS px, latitude AS py FROM ({{business_table}})),
pairs AS (
  SELECT px, py, zone_id, part, x1, y1, x2, y2, (x2 - x1) * (py - y1) - (px - x1) * (y2 - y1) AS cr
  FROM pts JOIN ({{zone_edges_degrees}}) e
    ON py >= least(y1, y2) AND py <= greatest(y1, y2) AND px <= greatest(x1, x2)),
per_part AS (
  SELECT px, py, zone_id, part,
         sum(CASE WHEN (y1 > py) <> (y2 > py) AND ((cr > 0) = (y2 > y1)) THEN 1 ELSE 0 END) % 2 = 1 AS odd,
         bool_or(cr = 0 AND px >= least(x1, x2)) AS touch
  FROM pairs GROUP BY px, py, zone_id, part)
SELECT px AS longitude, py AS latitude, zone_id FROM per_part
GROUP BY px, py, zone_id HAVING bool_or(odd) AND NOT bool_or(touch)
