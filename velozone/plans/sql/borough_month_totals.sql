-- Taxi visits by borough and month with borough, month and grand totals.
SELECT borough, month, grouping(borough, month)::INT AS level, sum(visits)::BIGINT AS visits
FROM ({{taxi_zone_months}}) t JOIN ({{zone_names}}) z USING (zone_id)
GROUP BY CUBE (borough, month)
