-- Lines of the used CSV members of used archives.
SELECT archive, path AS member, line_no, line FROM trip_file_lines
WHERE archive IS NOT NULL
  AND regexp_extract(archive, '([^/]*)$', 1) LIKE '%.zip'
  AND NOT starts_with(regexp_extract(archive, '([^/]*)$', 1), '201307-201402')
  AND path LIKE '%.csv' AND NOT starts_with(path, '_')
