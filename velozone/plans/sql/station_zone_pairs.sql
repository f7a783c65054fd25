-- Distinct pairs of zone and station whose position lies inside the zone.
SELECT DISTINCT p.zone_id, s.station_id
FROM ({{stations}}) s JOIN ({{station_points_in_zones}}) p USING (longitude, latitude)
