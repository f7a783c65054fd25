-- Coordinate-era trip ends inside the zone map's box.
WITH t AS ({{coord_trips}}),
e AS (SELECT source_file, line_no, 'pickup' AS "end", month, pickup_longitude AS longitude, pickup_latitude AS latitude FROM t
      UNION ALL SELECT source_file, line_no, 'dropoff', month, dropoff_longitude, dropoff_latitude FROM t)
SELECT * FROM e
WHERE longitude BETWEEN -74.2555913631521 AND -73.7000090639354 AND latitude BETWEEN 40.4961153951704 AND 40.9155327770026
