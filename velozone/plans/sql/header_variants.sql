-- Header variants of delivered CSV files per family, with month range and file count.
WITH h AS (
  SELECT archive, path, regexp_extract(path, '([^/]*)$', 1) AS name, line FROM trip_file_lines
  WHERE line_no = 1 AND path LIKE '%.csv' AND NOT starts_with(path, '_')),
f AS (
  SELECT CASE WHEN contains(name, '_tripdata_') THEN split_part(name, '_tripdata_', 1) ELSE 'bike' END AS family,
         CASE WHEN regexp_extract(name, 'tripdata_(\d{4}-\d{2})', 1) <> '' THEN regexp_extract(name, 'tripdata_(\d{4}-\d{2})', 1)
              WHEN regexp_matches(name, '^\d{6}') THEN substr(name, 1, 4) || '-' || substr(name, 5, 2) ELSE '' END AS month,
         list_transform(string_split(line, ','), lambda x: trim(regexp_replace(trim(x), '^"(.*)"$', '\1'))) AS names
  FROM h)
SELECT family, array_to_string(names, ',') AS header, len(names)::INT AS width,
       min(month) AS first_month, max(month) AS last_month, count(*)::BIGINT AS files
FROM f GROUP BY family, header, width
