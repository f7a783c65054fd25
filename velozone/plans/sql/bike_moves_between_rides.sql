-- Bikes whose next ride starts at another station than the one where their last ride ended.
WITH r AS (SELECT * FROM ({{ride_times}}) WHERE bike_id IS NOT NULL AND started IS NOT NULL),
n AS (SELECT *, row_number() OVER (PARTITION BY bike_id ORDER BY started, source_file, line_no) AS k FROM r)
SELECT strftime(b.started, '%Y-%m') AS month, a.end_station_id AS from_station_id, b.start_station_id AS to_station_id,
       count(*)::BIGINT AS moves
FROM n a JOIN n b ON a.bike_id = b.bike_id AND b.k = a.k + 1
WHERE a.end_station_id <> b.start_station_id GROUP BY ALL
