-- Active stations per zone and month with their running maximum, null month last.
SELECT month, zone_id, active_stations,
       max(active_stations) OVER (PARTITION BY zone_id ORDER BY month ASC NULLS LAST
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak_stations,
       visits
FROM (SELECT month, zone_id, count(station_id)::BIGINT AS active_stations, sum(visits)::BIGINT AS visits
      FROM ({{station_visits_in_zones}}) GROUP BY month, zone_id)
