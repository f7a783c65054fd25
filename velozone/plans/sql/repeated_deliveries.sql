-- Files with lines delivered more than once, per table.
WITH r AS (
  SELECT 'taxi_point_rows' AS table_name, source_file, line_no FROM taxi_point_rows
  UNION ALL SELECT 'taxi_zone_rows', source_file, line_no FROM taxi_zone_rows
  UNION ALL SELECT 'fhv_pickup_rows', source_file, line_no FROM fhv_pickup_rows
  UNION ALL SELECT 'bike_rides', source_file, line_no FROM bike_rides)
SELECT table_name, source_file, count(*)::BIGINT AS rows, count(DISTINCT line_no)::BIGINT AS distinct_lines,
       (count(*) - count(DISTINCT line_no))::BIGINT AS extra_copies
FROM r GROUP BY table_name, source_file HAVING count(*) > count(DISTINCT line_no)
