-- Bike rides per start month between start and end station.
SELECT start_month AS month, start_id, end_id, count(*)::BIGINT AS rides FROM ({{bike_trips}})
WHERE start_month IS NOT NULL AND start_id IS NOT NULL AND end_id IS NOT NULL GROUP BY ALL
