-- Zone-era trips from 2016-07 with the month of their file and both zone ids.
SELECT source_file, line_no, month, pu_location_id AS pickup_zone_id, do_location_id AS dropoff_zone_id
FROM (SELECT DISTINCT ON (source_file, line_no) *, regexp_extract(source_file, 'tripdata_(\d{4}-\d{2})\.csv', 1) AS month
      FROM taxi_zone_rows)
WHERE month >= '2016-07'
