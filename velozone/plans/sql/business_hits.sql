-- Hits of successful search responses with their position in the response.
SELECT response_id, (u.pos - 1)::INT AS position, u.b.id AS id, u.b.name AS name, u.b.distance AS distance,
       u.b.rating AS rating, u.b.review_count AS review_count,
       u.b.coordinates.latitude AS latitude, u.b.coordinates.longitude AS longitude
FROM search_responses,
     LATERAL (SELECT unnest(businesses) AS b, generate_subscripts(businesses, 1) AS pos) u
WHERE error IS NULL
