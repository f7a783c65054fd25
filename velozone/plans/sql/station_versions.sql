-- Unbroken stretches of sightings of each station at one position; a stretch starts where the last sighting was elsewhere.
WITH r AS ({{ride_times}}),
s AS (SELECT start_station_id AS station_id, started AS moment, start_station_latitude AS latitude, start_station_longitude AS longitude FROM r
      UNION ALL SELECT end_station_id, stopped, end_station_latitude, end_station_longitude FROM r),
k AS (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY moment, latitude, longitude)
             - row_number() OVER (PARTITION BY station_id, latitude, longitude ORDER BY moment) AS stretch
      FROM s WHERE station_id IS NOT NULL AND moment IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL),
v AS (SELECT station_id, latitude, longitude, min(moment) AS valid_from, count(*)::BIGINT AS sightings,
             max(moment) AS last_seen FROM k GROUP BY station_id, latitude, longitude, stretch)
SELECT station_id, (row_number() OVER w)::INT AS version, latitude, longitude, valid_from, lead(valid_from) OVER w AS valid_to, sightings
FROM v WINDOW w AS (PARTITION BY station_id ORDER BY valid_from, last_seen, latitude, longitude)
