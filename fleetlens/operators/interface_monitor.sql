-- Valid samples of watched interfaces with their metric lines.
WITH ps AS (SELECT DISTINCT probe_id, host, interface, ts, received_at, output FROM probes),
pls AS (
  SELECT *, list_filter(regexp_split_to_array(output, '\r\n|\r|\n'), lambda x: contains(x, 'Link detected')) AS m FROM ps),
s AS (
  SELECT probe_id, host, interface, ts, received_at,
         CAST(CASE WHEN len(m) = 1 THEN CASE WHEN regexp_matches(m[1], '(^|[ \t])yes[ \t]*$') THEN 1 ELSE 0 END END AS INTEGER) AS status
  FROM pls),
pq AS (SELECT DISTINCT probe_id, host, interface, ts, output FROM probes),
pql AS (
  SELECT probe_id, host, interface, ts,
         list_filter(regexp_split_to_array(output, '\r\n|\r|\n'), lambda x: contains(x, 'Speed:'))[1] AS line
  FROM pq),
pqt AS (SELECT probe_id, host, interface, ts, regexp_replace(split_part(line, ':', 2), '[^0-9+]', '', 'g') AS speed_text FROM pql),
sp AS (
  SELECT probe_id, host, interface, ts,
         CASE WHEN regexp_full_match(speed_text, '\+?[0-9]+') THEN TRY_CAST(ltrim(speed_text, '+') AS BIGINT) END AS speed
  FROM pqt),
fl0 AS (SELECT host, min(captured_at) AS c FROM link_listings WHERE output IS NOT NULL GROUP BY host),
fnames_l AS (
  SELECT k.host, k.captured_at, regexp_split_to_array(k.output, '\r\n|\r|\n') AS ls
  FROM link_listings k JOIN fl0 ON k.host = fl0.host AND k.captured_at = fl0.c WHERE k.output IS NOT NULL),
fnames_x AS (SELECT host, captured_at, unnest(ls) AS line FROM fnames_l),
fnames AS (
  SELECT DISTINCT host, captured_at, regexp_replace(split_part(line, ':', 2), '^[ \t]+|[ \t]+$', '', 'g') AS interface
  FROM fnames_x WHERE contains(line, 'mtu') AND contains(line, ':')),
fsr AS (
  SELECT host, interface, speed FROM (
    SELECT *, row_number() OVER (PARTITION BY host, interface ORDER BY ts, probe_id) AS rn FROM sp)
  WHERE rn = 1),
disc AS (
  SELECT DISTINCT n.host, n.interface FROM fnames n JOIN fsr ON n.host = fsr.host AND n.interface = fsr.interface
  WHERE NOT (starts_with(n.interface, 'lo') OR starts_with(n.interface, 'docker')) AND fsr.speed >= 10),
wl AS (
  SELECT DISTINCT host, interface, 'explicit' AS source FROM explicit_interfaces
  UNION ALL
  SELECT host, interface, 'discovered' AS source FROM disc
  WHERE host NOT IN (SELECT host FROM explicit_interfaces))
SELECT s.probe_id, s.host, s.interface, s.ts, s.status,
       'int-test,interface-name=' || s.interface || ' ' || CAST(s.status AS VARCHAR) AS line
FROM s JOIN wl ON s.host = wl.host AND s.interface = wl.interface
WHERE s.status IS NOT NULL
