-- Every archive member with the archive and member tests of the extraction.
SELECT archive, member, a AS archive_used, m AS member_used, a AND m AS selected FROM (
  SELECT DISTINCT archive, path AS member,
         (regexp_extract(archive, '([^/]*)$', 1) LIKE '%.zip' AND NOT starts_with(regexp_extract(archive, '([^/]*)$', 1), '201307-201402')) AS a,
         (path LIKE '%.csv' AND NOT starts_with(path, '_')) AS m
  FROM trip_file_lines WHERE archive IS NOT NULL)
