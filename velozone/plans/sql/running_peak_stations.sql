-- Active bike stations per zone and month and their running maximum.
SELECT month, zone_id, active_stations, peak_stations FROM ({{zone_station_peaks}})
