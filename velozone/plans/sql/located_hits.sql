-- Hits that carry both coordinates.
SELECT response_id, position, id, distance, rating, review_count, latitude, longitude FROM ({{business_hits}})
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
