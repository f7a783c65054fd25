-- Every zone with its business metrics.
SELECT z.zone_id, z.zone_name, z.borough, b.avg_rating, b.sum_reviews, b.weighted_sum_reviews
FROM ({{zone_names}}) z LEFT JOIN ({{business_zone_stats}}) b USING (zone_id)
