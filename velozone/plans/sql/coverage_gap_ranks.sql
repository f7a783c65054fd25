-- Zones ranked by taxi demand per bike station, zones without stations first.
SELECT zone_id, taxi_visits, bike_stations, taxi_visits / nullif(bike_stations, 0) AS visits_per_station,
       row_number() OVER (ORDER BY (bike_stations = 0) DESC, taxi_visits / nullif(bike_stations, 0) DESC NULLS LAST,
                          taxi_visits DESC, zone_id)::INT AS gap_rank
FROM ({{zone_stats}})
