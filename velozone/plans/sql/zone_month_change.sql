-- Month-over-month change of taxi visits per zone.
SELECT month, zone_id, visits, prev_month, prev_visits, visits - prev_visits AS change,
       (visits - prev_visits) / nullif(prev_visits, 0) AS growth
FROM (SELECT month, zone_id, visits,
             lag(month) OVER (PARTITION BY zone_id ORDER BY month) AS prev_month,
             lag(visits) OVER (PARTITION BY zone_id ORDER BY month) AS prev_visits
      FROM ({{taxi_zone_months}}))
