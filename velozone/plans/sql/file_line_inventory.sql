-- Per delivered CSV file: header width, all lines, and blank, short and long data lines.
WITH l AS (
  SELECT archive, path, line_no, trim(line) = '' AS blank,
         length(regexp_replace(line, '"[^"]*("|$)', '', 'g'))
           - length(replace(regexp_replace(line, '"[^"]*("|$)', '', 'g'), ',', '')) + 1 AS nf
  FROM trip_file_lines WHERE path LIKE '%.csv'),
w AS (SELECT archive, path, max(CASE WHEN line_no = 1 THEN nf END) AS width FROM l GROUP BY archive, path)
SELECT l.archive, l.path, w.width::INT AS width, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE line_no > 1 AND blank)::BIGINT AS blank,
       count(*) FILTER (WHERE line_no > 1 AND NOT blank AND nf < w.width)::BIGINT AS short,
       count(*) FILTER (WHERE line_no > 1 AND NOT blank AND nf > w.width)::BIGINT AS long
FROM l JOIN w ON l.archive IS NOT DISTINCT FROM w.archive AND l.path = w.path
GROUP BY l.archive, l.path, w.width
