-- Station ids at two or more positions with the number of zones they fall in.
SELECT s.station_id, s.positions, coalesce(z.zones, 0)::BIGINT AS zones
FROM (SELECT station_id, count(*)::BIGINT AS positions FROM ({{stations}}) WHERE station_id IS NOT NULL
      GROUP BY station_id HAVING count(*) >= 2) s
LEFT JOIN (SELECT station_id, count(DISTINCT zone_id)::BIGINT AS zones FROM ({{station_zone_pairs}})
           GROUP BY station_id) z USING (station_id)
