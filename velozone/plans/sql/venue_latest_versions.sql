-- Latest directory row per business.
SELECT business_id, name, latitude, longitude, rating, review_count, is_closed, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY updated_at DESC) AS rn FROM venue_directory)
WHERE rn = 1
