-- Trip ends whose zone id is a known zone.
SELECT * FROM ({{trip_endpoints}}) WHERE zone_id BETWEEN 1 AND 263
