-- Coordinate-era taxi trips up to 2016-06 with the month of their file.
SELECT source_file, line_no, month, pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude
FROM (SELECT DISTINCT ON (source_file, line_no) *, regexp_extract(source_file, 'tripdata_(\d{4}-\d{2})\.csv', 1) AS month
      FROM taxi_point_rows)
WHERE month <= '2016-06'
