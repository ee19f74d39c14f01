-- Interfaces of each host's latest listing with their latest known speed.
WITH pq AS (SELECT DISTINCT probe_id, host, interface, ts, output FROM probes),
pql AS (
  SELECT probe_id, host, interface, ts,
         list_filter(regexp_split_to_array(output, '\r\n|\r|\n'), lambda x: contains(x, 'Speed:'))[1] AS line
  FROM pq),
pqt AS (SELECT probe_id, host, interface, ts, regexp_replace(split_part(line, ':', 2), '[^0-9+]', '', 'g') AS speed_text FROM pql),
sp AS (
  SELECT probe_id, host, interface, ts,
         CASE WHEN regexp_full_match(speed_text, '\+?[0-9]+') THEN TRY_CAST(ltrim(speed_text, '+') AS BIGINT) END AS speed
  FROM pqt),
ll AS (SELECT host, max(captured_at) AS c FROM link_listings WHERE output IS NOT NULL GROUP BY host),
nm_l AS (
  SELECT k.host, k.captured_at, regexp_split_to_array(k.output, '\r\n|\r|\n') AS ls
  FROM link_listings k JOIN ll ON k.host = ll.host AND k.captured_at = ll.c WHERE k.output IS NOT NULL),
nm_x AS (SELECT host, captured_at, unnest(ls) AS line FROM nm_l),
nm AS (
  SELECT DISTINCT host, captured_at, regexp_replace(split_part(line, ':', 2), '^[ \t]+|[ \t]+$', '', 'g') AS interface
  FROM nm_x WHERE contains(line, 'mtu') AND contains(line, ':')),
names AS (SELECT DISTINCT host, interface FROM nm),
lat AS (
  SELECT host, interface, speed, ts FROM (
    SELECT *, row_number() OVER (PARTITION BY host, interface ORDER BY ts DESC, probe_id DESC) AS rn
    FROM sp WHERE speed IS NOT NULL)
  WHERE rn = 1)
SELECT n.host, n.interface, starts_with(n.interface, 'lo') OR starts_with(n.interface, 'docker') AS excluded,
       lat.speed, lat.ts AS speed_ts
FROM names n LEFT JOIN lat ON n.host = lat.host AND n.interface = lat.interface
