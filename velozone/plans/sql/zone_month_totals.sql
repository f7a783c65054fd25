-- Taxi and bike visits per zone and month, each source totalled on its own.
SELECT month, zone_id, coalesce(t.visits, 0)::BIGINT AS taxi_visits, coalesce(b.visits, 0)::BIGINT AS bike_visits,
       coalesce(b.stations, 0)::BIGINT AS bike_stations,
       coalesce(b.visits, 0) / nullif(coalesce(t.visits, 0) + coalesce(b.visits, 0), 0) AS bike_share
FROM (SELECT * FROM ({{taxi_zone_months}}) WHERE month IS NOT NULL) t
FULL JOIN (SELECT * FROM ({{bike_zone_months}}) WHERE month IS NOT NULL) b USING (month, zone_id)
