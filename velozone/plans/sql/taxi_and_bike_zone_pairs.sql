-- Taxi trips and bike rides from zone to zone, 2016-07 to 2019-12.
WITH b AS (SELECT * FROM ({{bike_trips}}) WHERE start_month BETWEEN '2016-07' AND '2019-12'),
p AS ({{station_points_in_zones}}),
bikes AS (SELECT f.zone_id AS a, t.zone_id AS z, count(*) AS n FROM b
          JOIN p f ON f.longitude = start_longitude AND f.latitude = start_latitude
          JOIN p t ON t.longitude = end_longitude AND t.latitude = end_latitude GROUP BY ALL),
taxis AS (SELECT pickup_zone_id AS a, dropoff_zone_id AS z, count(*) AS n FROM ({{zone_trips}})
          WHERE month <= '2019-12' AND pickup_zone_id BETWEEN 1 AND 263 AND dropoff_zone_id BETWEEN 1 AND 263 GROUP BY ALL)
SELECT a AS from_zone_id, z AS to_zone_id, coalesce(taxis.n, 0)::BIGINT AS taxi_trips,
       coalesce(bikes.n, 0)::BIGINT AS bike_rides,
       coalesce(bikes.n, 0) / (coalesce(taxis.n, 0) + coalesce(bikes.n, 0)) AS bike_share
FROM taxis FULL JOIN bikes USING (a, z)
