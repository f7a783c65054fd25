-- Bike statistics attached to taxi zone-months.
SELECT t.month, t.zone_id, t.visits AS taxi_visits, b.visits AS bike_visits, b.stations AS bike_stations
FROM ({{taxi_zone_months}}) t LEFT JOIN ({{bike_zone_months}}) b ON t.zone_id = b.zone_id AND t.month = b.month
