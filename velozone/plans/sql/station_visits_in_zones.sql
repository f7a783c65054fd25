-- Monthly station visits with the zones of each station.
SELECT v.month, z.zone_id, v.station_id, v.visits
FROM ({{station_visits}}) v JOIN ({{station_zone_pairs}}) z ON v.station_id = z.station_id
