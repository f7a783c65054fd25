-- Every bike ride once, with its starting and stopping time in full precision.
SELECT source_file, line_no, bike_id, tripduration, start_station_id, end_station_id, start_station_latitude, start_station_longitude,
       end_station_latitude, end_station_longitude,
       coalesce(try_strptime(starttime, '%m/%d/%Y %H:%M:%S'), try_strptime(starttime, '%m/%d/%Y %H:%M'),
                try_strptime(starttime, '%Y-%m-%d %H:%M:%S'), try_strptime(starttime, '%Y-%m-%d %H:%M:%S.%f')) AS started,
       coalesce(try_strptime(stoptime, '%m/%d/%Y %H:%M:%S'), try_strptime(stoptime, '%m/%d/%Y %H:%M'),
                try_strptime(stoptime, '%Y-%m-%d %H:%M:%S'), try_strptime(stoptime, '%Y-%m-%d %H:%M:%S.%f')) AS stopped
FROM (SELECT DISTINCT ON (source_file, line_no) * FROM bike_rides)
