-- The 50 nearest businesses within the search radius of every zone centroid, ties by id.
SELECT zone_id, rank::INT AS rank, business_id, distance, rating, review_count FROM (
  SELECT *, row_number() OVER (PARTITION BY zone_id ORDER BY distance, business_id) AS rank
  FROM ({{centroid_business_distances}}))
WHERE rank <= 50
