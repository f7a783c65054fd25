-- Per taxi file: rows whose own time falls before, after or outside the month its name gives.
WITH t AS (
  SELECT DISTINCT source_file, line_no, pickup_datetime AS ts FROM taxi_point_rows
  UNION SELECT DISTINCT source_file, line_no, pickup_datetime FROM taxi_zone_rows
  UNION SELECT DISTINCT source_file, line_no, pickup_date FROM fhv_pickup_rows),
m AS (SELECT source_file, regexp_extract(source_file, 'tripdata_(\d{4}-\d{2})\.csv', 1) AS file_month,
             strftime(ts, '%Y-%m') AS row_month FROM t)
SELECT source_file, file_month, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE file_month <> '' AND row_month < file_month)::BIGINT AS late,
       count(*) FILTER (WHERE file_month <> '' AND row_month > file_month)::BIGINT AS early,
       count(*) FILTER (WHERE row_month IS NULL)::BIGINT AS missing
FROM m GROUP BY source_file, file_month
