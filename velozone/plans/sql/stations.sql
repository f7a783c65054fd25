-- Distinct in-box bike station positions over both ride ends.
WITH b AS ({{bike_trips}}),
e AS (SELECT start_id AS station_id, start_latitude AS latitude, start_longitude AS longitude FROM b
      UNION ALL SELECT end_id, end_latitude, end_longitude FROM b)
SELECT DISTINCT station_id, latitude, longitude FROM e
WHERE latitude BETWEEN 40.4961153951704 AND 40.9155327770026 AND longitude BETWEEN -74.2555913631521 AND -73.7000090639354
