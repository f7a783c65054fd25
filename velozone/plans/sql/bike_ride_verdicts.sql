-- Each bike ride with the first validation rule it fails.
WITH r AS (SELECT DISTINCT * FROM bike_rides),
p AS (
  SELECT source_file, line_no, start_station_id, end_station_id,
         start_station_latitude AS slat, start_station_longitude AS slon,
         end_station_latitude AS elat, end_station_longitude AS elon,
         coalesce(try_strptime(trim(starttime), '%m/%d/%Y %H:%M:%S'), try_strptime(trim(starttime), '%m/%d/%Y %H:%M'),
                  try_strptime(trim(starttime), '%Y-%m-%d %H:%M:%S'), try_strptime(trim(starttime), '%Y-%m-%d %H:%M:%S.%f')) AS t0,
         coalesce(try_strptime(trim(stoptime), '%m/%d/%Y %H:%M:%S'), try_strptime(trim(stoptime), '%m/%d/%Y %H:%M'),
                  try_strptime(trim(stoptime), '%Y-%m-%d %H:%M:%S'), try_strptime(trim(stoptime), '%Y-%m-%d %H:%M:%S.%f')) AS t1
  FROM r)
SELECT source_file, line_no,
  CASE WHEN t0 IS NULL OR t1 IS NULL THEN 'bad_time'
       WHEN t1 < t0 THEN 'reversed'
       WHEN start_station_id IS NULL OR end_station_id IS NULL THEN 'no_station'
       WHEN NOT coalesce(slat BETWEEN 40.4961153951704 AND 40.9155327770026 AND slon BETWEEN -74.2555913631521 AND -73.7000090639354, false)
         OR NOT coalesce(elat BETWEEN 40.4961153951704 AND 40.9155327770026 AND elon BETWEEN -74.2555913631521 AND -73.7000090639354, false)
       THEN 'off_map' END AS reason
FROM p
