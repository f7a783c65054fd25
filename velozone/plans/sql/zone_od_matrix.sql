-- Zone-era trips per month between known pickup and dropoff zones.
SELECT month, pickup_zone_id, dropoff_zone_id, count(*)::BIGINT AS trips FROM ({{zone_trips}})
WHERE pickup_zone_id BETWEEN 1 AND 263 AND dropoff_zone_id BETWEEN 1 AND 263 GROUP BY ALL
