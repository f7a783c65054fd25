-- Zone-era yellow and green rows parsed from raw lines: zone ids by position, strict integers only.
WITH f AS (
  SELECT path, line_no, line,
         regexp_extract(regexp_extract(path, '([^/]*)$', 1), '^(yellow|green)_tripdata_(\d{4}-\d{2})\.csv$', 1) AS family,
         regexp_extract(regexp_extract(path, '([^/]*)$', 1), '^(yellow|green)_tripdata_(\d{4}-\d{2})\.csv$', 2) AS month,
         string_split(line, ',') AS fields
  FROM trip_file_lines
  WHERE archive IS NULL AND line_no > 1 AND trim(line) <> ''),
z AS (
  SELECT path, line_no, month,
         trim(CASE family WHEN 'yellow' THEN fields[8] ELSE fields[6] END) AS pu,
         trim(CASE family WHEN 'yellow' THEN fields[9] ELSE fields[7] END) AS do_
  FROM f WHERE family <> '' AND month BETWEEN '2016-07' AND '2019-12')
SELECT path, line_no, month,
       CASE WHEN regexp_full_match(pu, '[+-]?[0-9]+') THEN TRY_CAST(pu AS INTEGER) END AS pickup_zone_id,
       CASE WHEN regexp_full_match(do_, '[+-]?[0-9]+') THEN TRY_CAST(do_ AS INTEGER) END AS dropoff_zone_id
FROM z
