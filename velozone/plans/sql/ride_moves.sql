-- Bikes taken from (-1) and brought to (+1) a station, with the moment in full precision.
WITH b AS (SELECT DISTINCT ON (source_file, line_no) * FROM bike_rides),
m AS (SELECT start_station_id AS station_id, starttime AS t, -1 AS change FROM b
      UNION ALL SELECT end_station_id, stoptime, 1 FROM b)
SELECT * FROM (
  SELECT station_id, change,
         coalesce(try_strptime(t, '%m/%d/%Y %H:%M:%S'), try_strptime(t, '%m/%d/%Y %H:%M'),
                  try_strptime(t, '%Y-%m-%d %H:%M:%S'), try_strptime(t, '%Y-%m-%d %H:%M:%S.%f')) AS moment
  FROM m)
WHERE station_id IS NOT NULL AND moment IS NOT NULL
