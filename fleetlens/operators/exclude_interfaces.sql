-- Listed interfaces with kept = false for names starting with lo or docker.
WITH l AS (
  SELECT host, captured_at, regexp_split_to_array(output, '\r\n|\r|\n') AS ls
  FROM link_listings WHERE output IS NOT NULL),
x AS (
  SELECT host, captured_at, CAST(generate_subscripts(ls, 1) AS INTEGER) AS line_no, unnest(ls) AS line FROM l),
n AS (
  SELECT host, captured_at, line_no,
         regexp_replace(split_part(line, ':', 2), '^[ \t]+|[ \t]+$', '', 'g') AS interface
  FROM x WHERE contains(line, 'mtu') AND contains(line, ':'))
SELECT *, NOT (starts_with(interface, 'lo') OR starts_with(interface, 'docker')) AS kept FROM n
