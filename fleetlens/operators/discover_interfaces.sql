-- Interfaces of each host's first listing, not lo*/docker*, whose first probed speed is >= 10.
WITH p AS (SELECT DISTINCT probe_id, host, interface, ts, output FROM probes),
f AS (
  SELECT host, interface, output FROM (
    SELECT *, row_number() OVER (PARTITION BY host, interface ORDER BY ts, probe_id) AS rn FROM p)
  WHERE rn = 1),
fl AS (
  SELECT host, interface,
         list_filter(regexp_split_to_array(output, '\r\n|\r|\n'), lambda x: contains(x, 'Speed:'))[1] AS line
  FROM f),
ft AS (SELECT host, interface, regexp_replace(split_part(line, ':', 2), '[^0-9+]', '', 'g') AS speed_text FROM fl),
fs AS (
  SELECT host, interface, speed_text,
         CASE WHEN regexp_full_match(speed_text, '\+?[0-9]+') THEN TRY_CAST(ltrim(speed_text, '+') AS BIGINT) END AS speed
  FROM ft),
fl0 AS (SELECT host, min(captured_at) AS c FROM link_listings WHERE output IS NOT NULL GROUP BY host),
l AS (
  SELECT k.host, regexp_split_to_array(k.output, '\r\n|\r|\n') AS ls
  FROM link_listings k JOIN fl0 ON k.host = fl0.host AND k.captured_at = fl0.c WHERE k.output IS NOT NULL),
x AS (SELECT host, unnest(ls) AS line FROM l),
names AS (
  SELECT DISTINCT host, regexp_replace(split_part(line, ':', 2), '^[ \t]+|[ \t]+$', '', 'g') AS interface
  FROM x WHERE contains(line, 'mtu') AND contains(line, ':')),
disc AS (
  SELECT n.host, n.interface, fs.speed FROM names n JOIN fs ON n.host = fs.host AND n.interface = fs.interface
  WHERE NOT (starts_with(n.interface, 'lo') OR starts_with(n.interface, 'docker')) AND fs.speed >= 10)
SELECT host, interface, speed FROM disc
