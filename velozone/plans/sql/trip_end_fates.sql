-- Trip ends per source and month: without a place, off the map, on the map but in no zone, or counted.
WITH c AS (SELECT month, pickup_longitude AS x, pickup_latitude AS y FROM ({{coord_trips}})
           UNION ALL SELECT month, dropoff_longitude, dropoff_latitude FROM ({{coord_trips}})),
cr AS (SELECT *, round(CAST(CAST(x AS VARCHAR) AS DECIMAL(38, 15)), 3)::DOUBLE AS gx,
              round(CAST(CAST(y AS VARCHAR) AS DECIMAL(38, 15)), 3)::DOUBLE AS gy FROM c),
g AS (SELECT DISTINCT longitude AS gx, latitude AS gy, 1 AS hit FROM ({{grid_points_in_zones}})),
z AS (SELECT 'zone' AS source, month, unnest([pickup_zone_id, dropoff_zone_id]) AS zone_id FROM ({{zone_trips}})
      UNION ALL SELECT 'pickup', month, zone_id FROM ({{pickup_trips}})),
fates AS (
  SELECT 'coordinate' AS source, month, 1 AS n,
         CASE WHEN x IS NULL OR y IS NULL THEN 'missing'
              WHEN NOT (x BETWEEN -74.2555913631521 AND -73.7000090639354 AND y BETWEEN 40.4961153951704 AND 40.9155327770026)
              THEN 'outside' WHEN hit IS NULL THEN 'no_zone' ELSE 'counted' END AS fate
  FROM cr LEFT JOIN g USING (gx, gy)
  UNION ALL
  SELECT source, month, 1, CASE WHEN zone_id IS NULL THEN 'missing' WHEN zone_id BETWEEN 1 AND 263 THEN 'counted' ELSE 'outside' END
  FROM z
  UNION ALL
  SELECT 'bike', month, visits,
         CASE WHEN station_id IS NULL THEN 'missing'
              WHEN station_id NOT IN (SELECT station_id FROM ({{stations}}) WHERE station_id IS NOT NULL) THEN 'outside'
              WHEN station_id NOT IN (SELECT station_id FROM ({{station_zone_pairs}}) WHERE station_id IS NOT NULL) THEN 'no_zone'
              ELSE 'counted' END
  FROM ({{station_visits}}))
SELECT source, month, sum(n)::BIGINT AS ends,
       coalesce(sum(n) FILTER (fate = 'missing'), 0)::BIGINT AS missing,
       coalesce(sum(n) FILTER (fate = 'outside'), 0)::BIGINT AS outside,
       coalesce(sum(n) FILTER (fate = 'no_zone'), 0)::BIGINT AS no_zone,
       coalesce(sum(n) FILTER (fate = 'counted'), 0)::BIGINT AS counted
FROM fates GROUP BY source, month
