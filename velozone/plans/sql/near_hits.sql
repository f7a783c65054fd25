-- Hits within the search radius; missing and NaN distances stay.
SELECT response_id, position, id, distance, rating, review_count, latitude, longitude FROM ({{business_hits}})
WHERE distance IS NULL OR isnan(distance) OR distance <= 3000
