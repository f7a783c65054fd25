-- Every zone-era trip end and every single-zone for-hire pickup, unfiltered.
WITH z AS ({{zone_trips}}), p AS ({{pickup_trips}})
SELECT source_file, line_no, 'pickup' AS "end", month, pickup_zone_id AS zone_id FROM z
UNION ALL SELECT source_file, line_no, 'dropoff', month, dropoff_zone_id FROM z
UNION ALL SELECT source_file, line_no, 'pickup', month, zone_id FROM p
