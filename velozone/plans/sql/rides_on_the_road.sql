-- The most rides under way at one instant of each day, and hours ridden, by comparing rides with instants.
WITH t AS ({{ride_times}}),
r AS (SELECT started, stopped FROM t WHERE stopped > started),
d AS (SELECT DISTINCT unnest(generate_series(started::DATE, stopped::DATE, INTERVAL 1 DAY))::DATE AS day FROM r),
instants AS (SELECT DISTINCT started::DATE AS day, started AS moment FROM r UNION SELECT day, day::TIMESTAMP FROM d),
n AS (SELECT day, moment, (SELECT count(*) FROM r WHERE started <= moment AND stopped > moment) AS rides FROM instants),
h AS (SELECT day, sum(epoch_us(least(stopped, day + INTERVAL 1 DAY)) - epoch_us(greatest(started, day::TIMESTAMP))) / 3.6e9 AS ride_hours
      FROM d JOIN r ON started < day + INTERVAL 1 DAY AND stopped > day::TIMESTAMP GROUP BY day)
SELECT day, max(rides)::BIGINT AS peak, arg_min(moment, (-rides, moment)) AS peak_at, any_value(ride_hours) AS ride_hours
FROM n JOIN h USING (day) GROUP BY day HAVING max(rides) > 0
