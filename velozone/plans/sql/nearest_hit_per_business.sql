-- The nearest hit per business id; missing distances last, then lowest response and position.
SELECT id, response_id, position, distance, rating, review_count, latitude, longitude FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY (distance IS NULL OR isnan(distance)),
         CASE WHEN distance IS NULL OR isnan(distance) THEN 0 ELSE distance END, response_id, position) AS rn
  FROM ({{near_hits}})) WHERE rn = 1
