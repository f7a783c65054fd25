-- Zone-era pickups per zone, ISO weekday and hour.
SELECT pu_location_id AS zone_id, isodow(pickup_datetime)::INT AS weekday, hour(pickup_datetime)::INT AS hour,
       count(*)::BIGINT AS pickups
FROM (SELECT DISTINCT ON (source_file, line_no) * FROM taxi_zone_rows)
WHERE pickup_datetime IS NOT NULL AND pu_location_id BETWEEN 1 AND 263 GROUP BY ALL
