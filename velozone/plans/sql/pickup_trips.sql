-- Single-zone for-hire trips with the month of their file.
SELECT source_file, line_no, regexp_extract(source_file, 'tripdata_(\d{4}-\d{2})\.csv', 1) AS month, location_id AS zone_id
FROM (SELECT DISTINCT ON (source_file, line_no) * FROM fhv_pickup_rows)
