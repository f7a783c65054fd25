-- Taxi trips between two zones that took longer than the median bike ride there.
WITH p AS ({{station_points_in_zones}}),
b AS (SELECT f.zone_id AS a, t.zone_id AS z, count(*) AS n, quantile_disc(tripduration, 0.5) AS usual FROM ({{ride_times}})
      JOIN p f ON f.longitude = start_station_longitude AND f.latitude = start_station_latitude
      JOIN p t ON t.longitude = end_station_longitude AND t.latitude = end_station_latitude
      WHERE tripduration > 0 GROUP BY ALL),
x AS (SELECT pu_location_id AS a, do_location_id AS z, (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 1e6 AS seconds
      FROM (SELECT DISTINCT ON (source_file, line_no) * FROM taxi_zone_rows)
      WHERE regexp_extract(source_file, 'tripdata_(\d{4}-\d{2})\.csv', 1) >= '2016-07' AND dropoff_datetime > pickup_datetime
        AND pu_location_id BETWEEN 1 AND 263 AND do_location_id BETWEEN 1 AND 263)
SELECT a AS from_zone_id, z AS to_zone_id, any_value(n)::BIGINT AS bike_rides, any_value(usual)::INT AS bike_seconds,
       count(*)::BIGINT AS taxi_trips, count(*) FILTER (seconds > usual)::BIGINT AS slower_taxi_trips,
       sum(greatest(seconds - usual, 0)) AS seconds_saved
FROM x JOIN b USING (a, z) GROUP BY a, z
