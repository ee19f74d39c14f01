-- Probed interfaces that no listing of their host names.
WITH p AS (SELECT DISTINCT probe_id, host, interface FROM probes),
nm_l AS (
  SELECT k.host, k.captured_at, regexp_split_to_array(k.output, '\r\n|\r|\n') AS ls
  FROM link_listings k  WHERE k.output IS NOT NULL),
nm_x AS (SELECT host, captured_at, unnest(ls) AS line FROM nm_l),
nm AS (
  SELECT DISTINCT host, captured_at, regexp_replace(split_part(line, ':', 2), '^[ \t]+|[ \t]+$', '', 'g') AS interface
  FROM nm_x WHERE contains(line, 'mtu') AND contains(line, ':'))
SELECT host, interface, count(*) AS probes FROM p
WHERE NOT EXISTS (SELECT 1 FROM nm WHERE nm.host = p.host AND nm.interface = p.interface)
GROUP BY host, interface
