-- Interfaces added or removed between consecutive listings of a host.
WITH lt AS (SELECT DISTINCT host, captured_at FROM link_listings WHERE output IS NOT NULL),
seq AS (SELECT host, captured_at, lag(captured_at) OVER (PARTITION BY host ORDER BY captured_at) AS prev FROM lt),
nm_l AS (
  SELECT k.host, k.captured_at, regexp_split_to_array(k.output, '\r\n|\r|\n') AS ls
  FROM link_listings k  WHERE k.output IS NOT NULL),
nm_x AS (SELECT host, captured_at, unnest(ls) AS line FROM nm_l),
nm AS (
  SELECT DISTINCT host, captured_at, regexp_replace(split_part(line, ':', 2), '^[ \t]+|[ \t]+$', '', 'g') AS interface
  FROM nm_x WHERE contains(line, 'mtu') AND contains(line, ':')),
cur_names AS (
  SELECT n.host, n.captured_at, n.interface FROM nm n
  JOIN seq ON n.host = seq.host AND n.captured_at = seq.captured_at WHERE seq.prev IS NOT NULL),
prev_names AS (
  SELECT seq.host, seq.captured_at, n.interface FROM seq JOIN nm n ON n.host = seq.host AND n.captured_at = seq.prev)
SELECT host, captured_at, interface, 'added' AS change FROM (SELECT * FROM cur_names EXCEPT SELECT * FROM prev_names)
UNION ALL
SELECT host, captured_at, interface, 'removed' AS change FROM (SELECT * FROM prev_names EXCEPT SELECT * FROM cur_names)
