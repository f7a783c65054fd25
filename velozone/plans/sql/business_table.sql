-- Cleaned business table: near hits, one per business, with a position.
SELECT id AS business_id, review_count, rating, latitude, longitude FROM ({{nearest_hit_per_business}})
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
