-- How far each station's balance falls below and rises above its start of day, at worst.
WITH m AS ({{ride_moves}}),
r AS (SELECT station_id, moment::DATE AS day,
             sum(change) OVER (PARTITION BY station_id, moment::DATE ORDER BY moment
                               RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS balance FROM m),
d AS (SELECT station_id, day, greatest(0, -min(balance)) AS lack, greatest(0, max(balance)) AS excess FROM r GROUP BY ALL)
SELECT station_id, count(*)::BIGINT AS active_days, max(lack)::BIGINT AS bikes_needed,
       max(excess)::BIGINT AS free_docks_needed, max(lack + excess)::BIGINT AS docks_needed
FROM d GROUP BY station_id
