-- Month named by each trip file and its number of distinct lines.
WITH t AS (SELECT source_file, line_no FROM taxi_point_rows UNION ALL SELECT source_file, line_no FROM taxi_zone_rows
           UNION ALL SELECT source_file, line_no FROM fhv_pickup_rows),
f AS (SELECT source_file, regexp_extract(source_file, 'tripdata_(\d{4}-\d{2})\.csv', 1) AS month, count(DISTINCT line_no) AS rows
      FROM t GROUP BY source_file
      UNION ALL
      SELECT source_file, CASE WHEN regexp_matches(regexp_extract(source_file, '([^/]*)$', 1), '^\d{6}-')
                               THEN substr(regexp_extract(source_file, '([^/]*)$', 1), 1, 4) || '-' || substr(regexp_extract(source_file, '([^/]*)$', 1), 5, 2)
                               ELSE '' END, count(DISTINCT line_no)
      FROM bike_rides GROUP BY source_file)
SELECT source_file, month, rows::BIGINT AS rows FROM f
