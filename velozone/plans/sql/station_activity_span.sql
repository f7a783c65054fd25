-- First, last and count of active months and total visits per bike station.
SELECT station_id, min(month) AS first_month, max(month) AS last_month, count(DISTINCT month)::BIGINT AS active_months,
       sum(visits)::BIGINT AS visits
FROM ({{station_visits}}) WHERE month IS NOT NULL AND station_id IS NOT NULL GROUP BY station_id
